"""File and catalog sinks."""

from tillroll.sinks.catalog import (create_database, hive_support, quote_name, save_external_table,
                                    save_managed_table, save_text_table)
from tillroll.sinks.files import (CODECS, UnsafeOutputError, check_output, write_delimited,
                                  write_files, write_json, write_text)

__all__ = ["create_database", "hive_support", "quote_name", "save_external_table",
           "save_managed_table", "save_text_table", "CODECS", "UnsafeOutputError", "check_output",
           "write_delimited", "write_files", "write_json", "write_text"]
