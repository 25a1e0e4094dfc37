"""File and catalog sources."""

from tillroll.sources.files import (AVRO_CLASS, CSV_DIALECT, read_avro, read_delimited,
                                    read_delimited_text, read_format, read_lines, read_table_file,
                                    typed_from_text)

__all__ = ["AVRO_CLASS", "CSV_DIALECT", "read_avro", "read_delimited", "read_delimited_text",
           "read_format", "read_lines", "read_table_file", "typed_from_text"]
