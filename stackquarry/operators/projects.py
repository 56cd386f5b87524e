"""Detect programs by their project files and extract metadata from those files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    when,
)

from stackquarry.functions.arrays import bind_once
from stackquarry.functions.paths import directory, is_project_file, detect_iac_tool
from stackquarry.functions.text import trim_space
from stackquarry.operators.corpus import exclude_directories
from stackquarry.sources.rules import RuleBook

_JSON_ENVELOPE = "array<struct<name:variant,description:variant,app:variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def detect_projects(files: DataFrame) -> DataFrame:
    """Return the project files outside vendored directories, with each file's IaC tool in ``solution``."""
    path = col("path")
    return (
        exclude_directories(files)
        .filter(is_project_file(path))
        .withColumn("solution", detect_iac_tool(path))
    )


def program_metadata(files: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per program with the first eight columns of the programs table, plus ``problem``.

    An unparseable project file still counts as a program, with ``problem`` set to ``not_text``, ``empty`` or ``invalid``.
    """
    content, path = col("content"), col("path")
    fields = when(path.endswith(".json"), _json_fields(content)).otherwise(
        _yaml_fields(content)
    )
    projects = detect_projects(files).withColumn("fields", fields)
    name, description, runtime = (
        nullif(f"fields.{key}", lit("")) for key in ("name", "description", "runtime")
    )
    parse_error = (
        when(content.isNull(), "not_text")
        .when(trim_space(content) == "", "empty")
        .when(col("fields").isNull(), "invalid")
    )
    return projects.select(
        path.alias("id"),
        "repository",
        directory(path).alias("directory"),
        "solution",
        get(rules.matching_text("runtime", runtime), 0).label.alias("language"),
        name.alias("name"),
        description.alias("description"),
        runtime.alias("runtime"),
        parse_error.alias("problem"),
    )


def _fields(name: Column, description: Column, runtime: Column) -> Column:
    return struct(
        name.alias("name"), description.alias("description"), runtime.alias("runtime")
    )


def _json_fields(content: Column) -> Column:
    """Extract the top-level string fields of a JSON object, or null if the content is not a valid JSON object."""

    def string_or_null(value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", value.try_cast("string"))

    def extract_fields(parsed: Column) -> Column:
        project = get(parsed, 0)
        sentinel = get(parsed, 1)
        fields = _fields(
            string_or_null(project["name"]),
            string_or_null(project["description"]),
            string_or_null(project["app"]),
        )
        return when(
            (string_or_null(sentinel["name"]) == content_hash) & project.isNotNull(),
            fields,
        )

    # Spark returns partial results on a parse error and ignores trailing content, so append a sentinel. It is the
    # second element only if the content is exactly one JSON value. Content cannot forge it by including its own hash.
    content_hash = sha2(content, 256)
    wrapped_json = concat(
        lit("["), content, lit(',{"name":"'), content_hash, lit('"}]')
    )
    return bind_once(
        from_json(wrapped_json, _JSON_ENVELOPE, _STRICT_JSON), extract_fields
    )


def _yaml_fields(content: Column) -> Column:
    """Extract the top-level name, description and runtime of a YAML project file, or null if all three are absent."""

    def extract_scalar(pattern: str) -> Column:
        value = trim_space(regexp_extract(content, f"(?md)^{pattern}", 1))
        return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")

    runtime = coalesce(
        nullif(extract_scalar("runtime:(.*)"), lit("")),
        extract_scalar(r"runtime:.*(?:\n[ \t]+name:(.*))?"),
    )
    fields = _fields(
        extract_scalar("name:(.*)"), extract_scalar("description:(.*)"), runtime
    )
    return when(content.rlike("(?md)^(?:name|description|runtime):"), fields)
