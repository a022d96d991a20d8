"""License detection by hashing normalized text. No Python runs on the executors.

Documents and known licenses are normalized, loosely following the SPDX matching guidelines, and
joined on their SHA-256 digests. Each document is matched in full and also by paragraph and line,
because a notice is usually a small part of the document. Text that only mentions a license, or
changes a word of it, does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.frames import select_id_and_text, text_or_empty
from classmill.llm.license_catalog import known_licenses
from classmill.operators.lookups import join_lookup

# Maps equivalent spellings in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    " & ": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# Matches the characters before a line's first word, such as a comment marker or a bullet.
_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\) *+\d{4})"
_UP_TO_TERMS = r"[^\n]*?(?=all rights reserved|(?:licensed|released) under|$)"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)][ \t]"
_NOTICE_OPENING = (
    r"(?:th(?:is|e) \p{L}++ is )?(?:licensed|released|distributed|published|available)"
    r" under (?:the terms of )?(?:the |an? )?+(?!license)"
)


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return sorted ``licenses``, ``n_matches`` and ``is_license_text`` for each ``doc_id``.

    ``catalog`` has a ``license_id`` and ``text`` per variant, and defaults to the built-in catalog.
    ``n_matches`` counts the matching lines, paragraphs and full texts. ``is_license_text`` is true
    if the full text matches. A variant listed under multiple ids reports all of them.

    Null, empty and unlicensed texts have no licenses. Long texts are not truncated. Rows with the
    same key, including null, are treated as one document, so duplicate rows count once. Other
    columns are ignored. Empty input gives empty output.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    license_digests_df = (
        catalog.select(
            "license_id", _normalize_lines(text_or_empty("text")).alias("unit")
        )
        .where(r"license_id IS NOT NULL AND btrim(unit, '\n') != ''")
        .select("license_id", _hash_match_unit(F.col("unit")).alias("digest"))
        .distinct()
    )
    match_units_df = (
        select_id_and_text(docs, key, text)
        .select(
            "doc_id",
            F.btrim(_normalize_lines(F.col("text")), F.lit("\n")).alias("lines"),
        )
        .select(
            "doc_id",
            F.posexplode(_split_match_units(F.col("lines"))).alias("position", "unit"),
        )
        .where("position = 0 OR unit != ''")
        .select("doc_id", "position", _hash_match_unit(F.col("unit")).alias("digest"))
    )
    return (
        join_lookup(match_units_df, license_digests_df, ["digest"])
        .where("position = 0 OR license_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_set(license_id)) AS licenses"),
            F.expr(
                "count(DISTINCT if(license_id IS NULL, NULL, position)) AS n_matches"
            ),
            F.expr(
                "bool_or(position = 0 AND license_id IS NOT NULL) AS is_license_text"
            ),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Normalize to lowercase alphanumerics and newlines; strip copyright lines and list markers."""
    text = F.lower(text)
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    ignore_pattern = f"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}{_UP_TO_TERMS}|{_LIST_MARKER})"
    text = F.regexp_replace(text, ignore_pattern, "")
    text = F.regexp_replace(text, _LINE_PREFIX + _NOTICE_OPENING, "licensed under ")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def _split_match_units(text: Column) -> Column:
    """Return the full text, followed by any multiline paragraphs and lines that differ from it."""

    def split_on(separator: str) -> Column:
        return F.array_remove(F.split(text, separator), text)

    paragraphs = F.filter(split_on("\n\n+"), lambda paragraph: paragraph.contains("\n"))
    return F.concat(F.array(text), paragraphs, split_on("\n"))


def _hash_match_unit(unit: Column) -> Column:
    """Return the SHA-256 digest of a match unit, ignoring line breaks."""
    return F.sha2(F.replace(unit, F.lit("\n")), 256)
