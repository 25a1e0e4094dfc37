"""Ordered sinks: files read back in name order hold the rows in the stated order, with the stated file count."""

import glob
import gzip
import os

from tillroll.plans import runs
from tillroll.session import job_output

from compare import tables


def part_files(folder, suffix=""):
    return sorted(p for p in glob.glob(os.path.join(folder.replace("file:", ""), "part-*")) if p.endswith(suffix))


def text_lines(folder):
    out = []
    for path in part_files(folder):
        opener = gzip.open if path.endswith(".gz") else open
        with opener(path, "rt", encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_single_file_outputs_keep_their_order(spark):
    base = tables("sf0.01")
    busiest = runs.run_frequent_customers(spark, base).collect()
    folder = job_output(spark, base, "frequent_customers")
    assert len(part_files(folder, ".gz")) == 1
    lines = text_lines(folder)
    assert lines == ["|".join(str(v) for v in r if v is not None) for r in busiest]
    counts = [int(line.rsplit("|", 1)[1]) for line in lines]
    assert counts == sorted(counts, reverse=True)

    runs.run_customer_order_counts(spark, base)
    folder = job_output(spark, base, "customer_order_counts")
    files = part_files(folder, ".orc")
    assert len(files) == 1
    rows = spark.read.orc(files[0]).collect()
    assert [r.orders_count for r in rows] == sorted((r.orders_count for r in rows), reverse=True)

    top = [tuple(r) for r in runs.run_top_products_by_revenue(spark, base).collect()]
    folder = job_output(spark, base, "top_products_by_revenue")
    assert text_lines(folder) == ["|".join(f"{v:.2f}" if isinstance(v, float) else str(v) for v in r) for r in top]


def test_multi_file_outputs_are_ordered_across_files(spark):
    base = tables("sf0.01")
    runs.run_regroup_order_skus(spark, base)
    ids = [line.split(" ", 1)[0] for line in text_lines(job_output(spark, base, "regroup_order_skus", "lines"))]
    assert ids == sorted(ids) and len(ids) == len(set(ids))

    runs.run_invert_order_skus(spark, base)
    skus = [line.split(" ", 1)[0] for line in text_lines(job_output(spark, base, "invert_order_skus", "lines"))]
    assert skus == sorted(skus) and len(skus) == len(set(skus))

    runs.run_monthly_status_counts(spark, base)
    folder = job_output(spark, base, "monthly_status_counts")
    months = []
    for path in part_files(folder, ".parquet"):
        months.extend(r.order_date for r in spark.read.parquet(path).select("order_date").collect())
    assert months == sorted(months, reverse=True) and months
