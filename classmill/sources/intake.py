"""Parse raw CSV files line by line. Each file is stored as a single string value."""

from pyspark.sql import DataFrame

from classmill.operators.lookups import LookupTable

# Required header fields, which may appear in any order.
MEASUREMENT_FIELDS = ("Sepal.Length", "Sepal.Width", "Petal.Length", "Petal.Width")
LABEL_FIELD = "Species"
FIELDS = (*MEASUREMENT_FIELDS, LABEL_FIELD)

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def plain_name(field: str) -> str:
    """Normalize a header field to a column name, e.g. ``Sepal.Length`` to ``sepal_length``."""
    return field.replace(".", "_").lower()


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by ``file_id``, shuffling only the files that have duplicates."""
    files = files.select("file_id", "csv_text")
    duplicate_ids = files.groupBy("file_id").count().where("count > 1").drop("count")
    duplicate_lookup = LookupTable(duplicate_ids, ["file_id"])
    deduplicated_df = duplicate_lookup.attach(files, "left_semi").dropDuplicates(
        ["file_id"]
    )
    return duplicate_lookup.attach(files, "left_anti").union(deduplicated_df)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse and validate every non-empty line. The files must already be deduplicated.

    ``reason`` is null for valid lines. A file that is empty or has an invalid header produces a
    single row. Pass the result to :func:`accepted_lines` and :func:`rejected_lines`.
    """
    field_literals = ", ".join(f"'{field}'" for field in FIELDS)
    split_files_df = files.selectExpr(
        "file_id",
        r"split(nullif(csv_text, ''), r'\r?\n') AS lines",
        "split(lines[0], ',') AS header",
    ).selectExpr(
        "file_id",
        "lines",
        f"transform(array({field_literals}), name -> int(array_position(header, name)) - 1) AS positions",
        f"""CASE WHEN lines IS NULL THEN 'empty_file'
                 WHEN size(header) <> {len(FIELDS)} OR array_min(positions) < 0 THEN 'bad_header'
            END AS file_fault""",
    )
    # Split fields inside the generator so that downstream filters cannot re-evaluate the split.
    lines_expr = "IF(file_fault IS NULL, lines, slice(lines, 1, 1))"
    parse_line_expr = "(line, position) -> struct(position, line, split(line, ','))"
    lines_df = split_files_df.selectExpr(
        "file_id",
        "positions",
        "file_fault",
        f"inline_outer(transform({lines_expr}, {parse_line_expr})) AS (position, line, fields)",
    ).where("file_fault IS NOT NULL OR (position > 0 AND line <> '')")
    fields_df = lines_df.selectExpr(
        "*",
        *(
            f"nullif(nullif(get(fields, positions[{index}]), ''), 'NA') AS {plain_name(field)}"
            for index, field in enumerate(FIELDS)
        ),
    )
    has_bad_number = " OR ".join(
        f"{plain_name(field)} NOT RLIKE r'{PLAIN_DECIMAL}'"
        for field in MEASUREMENT_FIELDS
    )
    return fields_df.selectExpr(
        "file_id",
        "coalesce(position + 1, 0) AS line_no",
        f"""CASE WHEN file_fault IS NOT NULL THEN file_fault
                 WHEN size(fields) <> {len(FIELDS)} THEN 'field_count'
                 WHEN {has_bad_number} THEN 'bad_number'
            END AS reason""",
        "line",
        *map(plain_name, FIELDS),
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines for the training table, with measurements cast to double."""
    cast_exprs = [
        f"double({name}) AS {name}" for name in map(plain_name, MEASUREMENT_FIELDS)
    ]
    return parsed_df.where("reason IS NULL").selectExpr(
        "file_id", "line_no", *cast_exprs, plain_name(LABEL_FIELD)
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid files and lines, with the rejection reason and raw text."""
    return parsed_df.where("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )
