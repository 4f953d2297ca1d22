"""Read and write manifests: UTF-8 JSON Lines with ``audio_filepath, duration, text, lang``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uttermill.sources import storage
from uttermill.sources.lines import read_numbered_lines
from uttermill.sources.patterns import Paths, expand_paths

MANIFEST_FIELDS = ("audio_filepath", "duration", "text", "lang")
BLANK = "blank"

# JSON cannot represent NaN or infinity.
_JSON_DURATION = "IF(abs(duration) < double('inf'), duration, NULL) AS duration"
_STRICT_JSON = (
    "map('allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)
_LINES_PER_FILE_BITS = 36


def parse_lines(df: DataFrame, need_duration: bool = True) -> DataFrame:
    """Parse each ``raw_line`` into manifest fields and a ``problem`` column (null if valid).

    A valid line is exactly one standard JSON object with a string ``audio_filepath``, a numeric
    ``duration``, and ``text`` and ``lang`` each a string, null or absent. If ``need_duration`` is
    false, the duration may also be null or absent.

    ``from_json`` alone is too lenient in two ways. It coerces between numbers and strings, so
    fields are read as variants to preserve their JSON type. It also ignores trailing content, so
    the line is parsed inside an array, where the next element must be a sentinel holding its hash.
    """
    sentinel = "string(xxhash64(raw_line))"
    wrapped_json = (
        f"""concat('{{"items":[', raw_line, ',{{"seal":"', {sentinel}, '"}}]}}')"""
    )
    variant_fields = ", ".join(f"{name}: variant" for name in MANIFEST_FIELDS)
    schema = f"items array<struct<{variant_fields}, seal: string>>, corrupt string"
    types = {
        name: f"nvl(schema_of_variant(items[0].{name}), 'VOID')"
        for name in MANIFEST_FIELDS
    }
    duration_types = "BIGINT|DECIMAL|DOUBLE" + ("" if need_duration else "|VOID")
    problem_expr = rf"""CASE
        WHEN btrim(raw_line, ' \t\r\n') = '' THEN '{BLANK}'
        WHEN corrupt IS NOT NULL OR get(items, 0) IS NULL OR NOT get(items, 1).seal <=> {sentinel}
            THEN 'not_one_json_object'
        WHEN {types["audio_filepath"]} != 'STRING' THEN 'bad_audio_filepath'
        WHEN {types["duration"]} NOT RLIKE '^({duration_types})' THEN 'bad_duration'
        WHEN {types["text"]} NOT IN ('STRING', 'VOID') THEN 'bad_text'
        WHEN {types["lang"]} NOT IN ('STRING', 'VOID') THEN 'bad_lang'
    END"""
    target_types = {
        name: "double" if name == "duration" else "string" for name in MANIFEST_FIELDS
    }
    return (
        # Use a generator to parse each line once; a projection would be repeated in every filter.
        df.selectExpr(
            "*", f"inline(array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON})))"
        )
        .selectExpr("*", f"{problem_expr} AS problem")
        .selectExpr(
            *df.columns,
            *(
                f"IF(problem IS NULL, try_cast(items[0].{name} AS {target_type}), NULL) AS {name}"
                for name, target_type in target_types.items()
            ),
            "problem",
        )
    )


def read_manifests(
    spark: SparkSession,
    manifests: Paths | Mapping[str, Paths],
    split: str = "train",
    extra_fields: str = "shard_id bigint",
    keep_bad_lines: bool = False,
    need_duration: bool = True,
) -> DataFrame:
    """Read manifest files as utterances, with each row's ``manifest_path`` and ``line_no``.

    ``manifests`` accepts paths, globs or shard ranges, or a mapping of dataset names to them.
    ``utt_id`` is unique and increases in manifest order. Blank lines are skipped. Other invalid
    lines fail the job, or are returned with their ``problem`` if ``keep_bad_lines`` is set.
    """
    if not isinstance(manifests, Mapping):
        manifests = {"corpus": manifests}
    lines_df = read_numbered_lines(
        spark, {name: expand_paths(p) for name, p in manifests.items()}
    )
    # This is small: one row per file, a list Spark already holds in memory to plan the scan.
    files_df = (
        lines_df.select("label", "path")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY label, length(path), path) - 1L AS file_no",
        )
    )
    parsed_df = parse_lines(
        lines_df.join(files_df, ["label", "path"]).selectExpr(
            f"shiftleft(file_no, {_LINES_PER_FILE_BITS}) + line_index AS utt_id",
            "label AS dataset",
            "path AS manifest_path",
            "line_index + 1 AS line_no",
            "raw_line",
        ),
        need_duration,
    )
    parsed_df = (
        parsed_df.where(f"NOT problem <=> '{BLANK}'")
        .withColumns(
            {"split": F.lit(split), "extra": F.from_json("raw_line", extra_fields)}
        )
        .select("*", "extra.*")
        .drop("extra")
    )
    if keep_bad_lines:
        return parsed_df
    error_message = "concat(manifest_path, ', line ', line_no, ': ', problem)"
    validated_df = parsed_df.where(
        f"IF(problem IS NULL, true, raise_error({error_message}))"
    )
    return validated_df.drop("problem", "raw_line")


def _json_fields(
    extra_cols: Sequence[str], path_expr: str = "audio_filepath"
) -> list[str]:
    return [
        f"{path_expr} AS audio_filepath",
        _JSON_DURATION,
        "text",
        "lang",
        *extra_cols,
    ]


def to_json_line(*fields: str) -> Column:
    """Serialise SQL ``fields`` as a JSON object, keeping nulls and leaving non-ASCII unescaped."""
    return F.expr(
        f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
    )


def to_manifest_line(
    extra_cols: Sequence[str] = (), path_expr: str = "audio_filepath"
) -> Column:
    """Serialise the manifest fields and ``extra_cols``, using ``path_expr`` as the audio path."""
    return to_json_line(*_json_fields(extra_cols, path_expr))


def write_manifests(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write all columns as JSON Lines, partitioned by ``partition_by``, and read them back.

    Partition columns are also stored in each record, since directory names cannot distinguish null
    from an empty string. A rerun replaces the previous output only after its write completes.
    """
    spark = df.sparkSession
    path = storage.resolve_path(spark, path)
    lines_df = df.selectExpr(
        *_json_fields([c for c in df.columns if c not in MANIFEST_FIELDS])
    )
    dir_cols = {f"{name}_dir": F.url_encode(name) for name in partition_by}
    # Rebalance to write one file per small manifest and split large ones across tasks.
    output_df = (
        lines_df.withColumns(dir_cols).hint("rebalance", *dir_cols)
        if partition_by
        else lines_df
    )
    with storage.publishing(path) as staging_path:
        output_df.write.partitionBy(*dir_cols).json(
            staging_path, ignoreNullFields=False
        )
    reader = spark.read.schema(lines_df.schema).options(
        mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.json(storage.literal_path(path)).select(*df.columns)
