"""Independent DuckDB SQL reference implementations of each job, run over the input tables.

The statements live in each package's ``sql`` directory, named after the result they compute, and
the tests compare job output against them. A statement can select from another by name. Adding one
of the suffixes below evaluates the referenced statement over a subset of the landed rows.
"""

import re
from functools import cache
from pathlib import Path

from salesmart.sources.staging import CUTOVER

_BEFORE_CUTOVER = f"_loaded_at < DATE '{CUTOVER}'"
# For ``_at_cutover``, a dedicated statement also excludes order lines dated after the cutover.
_FILTER_BY_SUFFIX = {
    "_at_cutover": _BEFORE_CUTOVER,
    "_of_history": _BEFORE_CUTOVER,
    "_partly_landed": f"{_BEFORE_CUTOVER} OR (_load_batch_id % 2 <> 0 AND _source_row_num % 2 <> 0)",
}
_TABLE_REFERENCE = re.compile(r"\b((?:FROM|JOIN)\s+)([a-z_0-9]+)\b")
_MACRO_CALL = re.compile(r"\{\{(\w+):(.*?)\}\}", re.DOTALL)
_LANDED_TABLE_PATTERN = re.compile(r"stg_\w+|ref_promotion|ref_channel")

# Macros are called as {{name: argument; argument}}. DuckDB divides decimals as doubles, so
# ``quotient`` uses integer arithmetic on cents to round exactly.
_MACROS = {
    "trim": "trim({0}, ' ')",
    "text": "nullif(trim({0}, ' '), '')",
    "label": "coalesce(nullif(trim({0}, ' '), ''), 'Unknown')",
    "yes": "coalesce(upper(trim({0}, ' ')) IN ('Y', '1', 'TRUE', 'YES'), false)",
    "integer": "TRY_CAST(regexp_extract({0}, '^ *(-?[0-9]+) *$', 1) AS INTEGER)",
    "number": "TRY_CAST(regexp_extract({0}, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(12,2))",
    "unsigned_integer": (
        "coalesce(TRY_CAST(regexp_extract({0}, '^ *([0-9]+) *$', 1) AS INTEGER), 0)"
    ),
    "unsigned_number": (
        "coalesce(TRY_CAST(regexp_extract({0}, '^ *([0-9]+([.][0-9]+)?) *$', 1) "
        "AS DECIMAL(12,2)), 0)"
    ),
    "date": (
        "CASE WHEN regexp_full_match({0}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') "
        "AND NOT contains({0}, '0000-') THEN TRY_CAST({0} AS DATE) END"
    ),
    "date_key": (
        "CASE WHEN year({0}) BETWEEN 2020 AND 2030 "
        "THEN strftime({0}, '%Y%m%d')::INTEGER ELSE -1 END"
    ),
    "total": "coalesce(sum({0}), 0)::DECIMAL(16,2)",
    "quotient": (
        "((sign({0}) * sign({1}) * ((abs(({0}) * 200)::HUGEINT * (10 ** {2})::HUGEINT "
        "+ abs(({1}) * 100)::HUGEINT) // nullif(abs(({1}) * 200)::HUGEINT, 0)))::DECIMAL(30,0) "
        "* (0.1 ** {2})::DECIMAL(5,4))::DECIMAL(18,{2})"
    ),
    "latest": (
        "row_number() OVER (PARTITION BY {0} "
        "ORDER BY _loaded_at DESC, _load_batch_id DESC, _source_row_num DESC) = 1"
    ),
}


def build_statement(name: str) -> str:
    """Return the full SQL for a named result, including its dependencies."""
    return complete(f"SELECT * FROM {name}")


def complete(query: str, **overrides: str) -> str:
    """Prepend a query's dependencies as CTEs and expand macros.

    Keyword arguments override the definitions of the named dependencies.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for _, name in _TABLE_REFERENCE.findall(sql):
            definition = overrides.get(name) or _resolve_definition(name)
            if definition and name not in ctes:
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(query)
    ctes["result"] = query
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return _MACRO_CALL.sub(_expand_macro, f"WITH {cte_sql}\nSELECT * FROM result")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_definition(name: str) -> str | None:
    if name in statement_files():
        return statement_files()[name].read_text().strip()
    if not (suffix := next(filter(name.endswith, _FILTER_BY_SUFFIX), None)):
        return None
    base_name = name.removesuffix(suffix)
    if _LANDED_TABLE_PATTERN.fullmatch(base_name):
        return f"SELECT * FROM {base_name} WHERE {_FILTER_BY_SUFFIX[suffix]}"

    def append_suffix(match: re.Match) -> str:
        needs_suffix = match[2] in statement_files() or _LANDED_TABLE_PATTERN.fullmatch(
            match[2]
        )
        return match[0] + suffix if needs_suffix else match[0]

    return _TABLE_REFERENCE.sub(append_suffix, _resolve_definition(base_name))


def _expand_macro(match: re.Match) -> str:
    return _MACROS[match[1]].format(
        *(argument.strip() for argument in match[2].split(";"))
    )
