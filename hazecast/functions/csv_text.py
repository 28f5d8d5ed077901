"""SQL expressions that split CSV content in a string column into records and fields.

Each file here has its own header, but Spark's CSV reader applies one header to all files and
``from_csv`` only parses a single record with a known number of fields.
"""

# Quotes are only special at the start of a field, and a carriage return only before a line feed.
# Possessive quantifiers prevent a stack overflow on large files.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_PREFIX_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def split_records_sql(content: str) -> str:
    """Build SQL that splits a file into records, skipping empty lines. Quoted newlines are kept."""
    return f"regexp_extract_all({content}, r'{_RECORD_PATTERN}', 0)"


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into fields and unquotes them."""
    unquoted = (
        f"""replace(regexp_extract(cell, r'{_QUOTED_PREFIX_PATTERN}', 1), '""', '"')"""
        f" || regexp_replace(cell, r'{_QUOTED_PREFIX_PATTERN}', '')"
    )
    raw_fields = f"regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1)"
    return (
        f"""if(contains({record}, '"'), transform({raw_fields}, cell -> {unquoted}),"""
        f" split({record}, ','))"
    )
