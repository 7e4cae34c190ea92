"""SQL fragments for the DuckDB check queries kept beside each job.

The check queries restate what a job returns in plain SQL over the same tables, so that tests can compare
both engines row for row. These fragments mirror the column functions in ``tallyspark.functions``.
"""


def unquote_sql(x: str) -> str:
    """One pair of surrounding double quotes removed."""
    return (
        f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN substring({x}, 2, length({x}) - 2) ELSE {x} END)"
    )


def digits_int_sql(x: str) -> str:
    """All-digit text as an integer, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def decimal_sql(x: str) -> str:
    """Plain decimal text as a double, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END)"


def trim_ws_sql(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def single_spaces_sql(x: str) -> str:
    return f"regexp_replace({trim_ws_sql(x)}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')"


def folded_sql(x: str) -> str:
    """Text without regard to case and white space."""
    return f"lower({single_spaces_sql(x)})"


def split_list_sql(x: str) -> str:
    """Comma-joined text to a trimmed array without empty pieces; null stays null."""
    return f"list_filter(list_transform(string_split({x}, ','), lambda p: {trim_ws_sql('p')}), lambda p: p <> '')"


def added_on_sql(x: str) -> str:
    """Trimmed ``Month d, yyyy`` text as a date, else null."""
    return f"TRY_CAST(try_strptime({trim_ws_sql(x)}, '%B %-d, %Y') AS DATE)"


MEDAL = unquote_sql("medal")
SEX = unquote_sql("sex")
AGE = digits_int_sql("age")


def medal_counts_sql(medal: str = MEDAL) -> str:
    return ", ".join(
        f"CAST(count(CASE WHEN {medal} = '{m}' THEN 1 END) AS BIGINT) AS {m.lower()}" for m in ("Gold", "Silver", "Bronze")
    )


def split_date_sql(x: str) -> str:
    """Added-date text to [month and day, year], split at the last comma; '' gives [], null stays null."""
    t = trim_ws_sql(x)
    before = trim_ws_sql(f"regexp_extract({t}, '(?s)^(.*),', 1)")
    after = trim_ws_sql(f"regexp_extract({t}, '(?s),([^,]*)$', 1)")
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {t} = '' THEN []::VARCHAR[] "
        f"WHEN contains({t}, ',') THEN [{before}, {after}] ELSE [{t}] END)"
    )


# Current catalog: the latest version of each title.
CURRENT_TITLES = "(SELECT * FROM titles QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC) = 1)"
