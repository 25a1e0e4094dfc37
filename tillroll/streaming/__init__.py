"""Structured Streaming versions of the log, SKU and sales jobs.

All of them read new files as they arrive in a folder and keep their
progress in a checkpoint folder, so a stopped query resumes where it left off.
Outputs are written per micro-batch into ``batch=<id>`` folders with overwrite
semantics: a batch replayed after a failure rewrites exactly its own folder,
so each input row counts once across any number of restarts.
"""
from tillroll.streaming.hourly import read_hourly_brand_counts, start_device_brand_hourly
from tillroll.streaming.silence import read_silence_alerts, start_silence_alerts

__all__ = [
           "read_hourly_brand_counts", "start_device_brand_hourly",
           "read_silence_alerts", "start_silence_alerts"]
