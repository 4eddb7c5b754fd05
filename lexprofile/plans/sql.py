"""Shared pieces of the DuckDB reference SQL used to test the queries.

Each query module keeps the SQL that states its result beside its code; these
common table expressions define the line de-duplication and the tokenizer
the same way the Spark code does.  DuckDB lower-cases U+0130 (capital I with
dot) to a plain ``i``, while the Unicode default mapping gives ``i`` followed
by U+0307; the reference SQL spells that mapping out.
"""

# DuckDB expression: lower-case with the Unicode default mapping.
LOWER = "lower(replace({t}, chr(304), 'i' || chr(775)))"

# The delimiter class as an RE2 pattern (DuckDB's regex engine).
DELIMS_RE2 = '[ \\t\\r\\n!"(),.:;?\\[\\]_{}-]+'


def lower(expr: str) -> str:
    return LOWER.format(t=expr)


def strip_bom(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\x{{FEFF}}', '')"


# One row per line_id of text_lines.
LINES_CTE = """lines AS (
  SELECT line_id, any_value(version_id) AS version_id, any_value(line_no) AS line_no,
         any_value(text) AS text, any_value(ingested_at) AS ingested_at
  FROM text_lines GROUP BY line_id)"""

# Tokens (non-empty, with position) of every distinct line.
TOKENS_CTE = (
    """tokens AS (
  SELECT line_id, version_id, ingested_at, token, pos FROM (
    SELECT line_id, version_id, ingested_at, t.token,
           row_number() OVER (PARTITION BY line_id ORDER BY t.ord) AS pos
    FROM (SELECT line_id, version_id, ingested_at,
                 unnest(list_filter(regexp_split_to_array("""
    + lower(strip_bom("text"))
    + """, '"""
    + DELIMS_RE2
    + """'), lambda x: x <> '')) AS token,
                 generate_subscripts(list_filter(regexp_split_to_array("""
    + lower(strip_bom("text"))
    + """, '"""
    + DELIMS_RE2
    + """'), lambda x: x <> ''), 1) AS ord
          FROM lines) t) s)"""
)

# Word occurrences of every distinct line.
WORDS_CTE = """words AS (
  SELECT line_id, version_id, ingested_at, token AS word, pos FROM tokens
  WHERE regexp_full_match(token, '[a-z]+'))"""

# Letter occurrences of every distinct line.
LETTERS_CTE = (
    """letters AS (
  SELECT line_id, version_id, ingested_at, unnest(regexp_extract_all("""
    + lower("text")
    + """, '[a-z]')) AS letter FROM lines)"""
)

CORPUS_PREFIX = "WITH " + ",\n".join([LINES_CTE, TOKENS_CTE, WORDS_CTE, LETTERS_CTE])


def with_corpus(*ctes: str) -> str:
    """The corpus CTEs followed by further CTEs."""
    if not ctes:
        return CORPUS_PREFIX
    return CORPUS_PREFIX + ",\n" + ",\n".join(ctes)


def ranked_cte(name: str, source: str, keys: str = "") -> str:
    """CTE ``name``: frequency, rank and n per (keys, term) of a (keys, term) source."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"{keys}, term" if keys else "term"
    sel = f"{keys}, " if keys else ""
    return f"""{name} AS (
  SELECT {sel}term, count(*) AS frequency,
         row_number() OVER ({part} ORDER BY count(*) DESC, term) AS rank,
         count(*) OVER ({part}) AS n
  FROM {source} GROUP BY {group})"""


def band_where(rank: str = "rank", n: str = "n") -> str:
    """SQL predicates of the three bands, keyed by band name."""
    return {
        "popular": f"{rank} <= ({n} + 19) // 20",
        "common": f"{rank} BETWEEN greatest((19 * {n}) // 40, 1) AND (21 * {n} + 39) // 40",
        "rare": f"{rank} BETWEEN greatest((19 * {n}) // 20, 1) AND {n}",
    }


def bands_union(ranked: str, cols: str, n: str = "n") -> str:
    """SELECT of every (band, row) of a ranked CTE, one branch per band."""
    parts = [
        f"SELECT {cols.format(band=repr(b))} FROM {ranked} WHERE {cond}"
        for b, cond in band_where("rank", n).items()
    ]
    return "\nUNION ALL\n".join(parts)
