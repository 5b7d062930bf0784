"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs stray and unclosed quotes and does not report a row's source
line, so input files are read as text and parsed here.
"""

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_csv_fields(line: str, field_count: int) -> str:
    """Return an expression that parses a CSV line into an array of unquoted fields.

    The result is null unless the line has exactly ``field_count`` well-formed fields.
    """
    is_well_formed = rf"{line} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z'"
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1)"
    inner_text = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = f"""transform({raw_fields}, field -> if(startswith(field, '"'), {inner_text}, field))"""
    parsed_fields = (
        f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""
    )
    return f"if({is_well_formed}, {parsed_fields}, NULL)"
