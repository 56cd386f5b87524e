"""Column expressions for parsing and classifying file paths."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

# Maps each project file name (case-sensitive) to its IaC tool.
PROJECT_FILES = {
    "cdk.json": "AWS CDK",
    "cdktf.json": "CDKTF",
    "Pulumi.yaml": "Pulumi",
    "Pulumi.yml": "Pulumi",
}
# File extensions of the languages that programs and tests are written in.
LANGUAGE_BY_EXTENSION = {
    ".cs": "csharp",
    ".go": "go",
    ".java": "java",
    ".js": "javascript",
    ".py": "python",
    ".ts": "typescript",
}
# Folders that contain third-party code or version control metadata.
VENDORED_FOLDERS = ("node_modules", ".git")


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_prefix(path: Column) -> Column:
    """Return the path up to and including the last slash; empty for a file at the root."""
    return left(path, length(path) - length(file_name(path)))


def directory(path: Column) -> Column:
    """Return the parent directory without a trailing slash; empty for a file at the root."""
    return left(path, length(path) - length(file_name(path)) - 1)


def enclosing_prefixes(path: Column) -> Column:
    """Return all ancestor folder prefixes, outermost first: ``a/b/c`` gives the root, ``a/`` and ``a/b/``."""
    depths = sequence(lit(0), size(split(path, "/")) - 1)
    return transform(
        depths,
        lambda depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", path, lit("/"), depth), lit("/"))
        ),
    )


def extension(path: Column) -> Column:
    """Return the lowercase file extension without the dot; empty if the file name has no dot."""
    name = file_name(path)
    return when(name.contains("."), lower(substring_index(name, ".", -1))).otherwise("")


def is_inside(path: Column, folders: Iterable[str] = VENDORED_FOLDERS) -> Column:
    """Check whether any ancestor folder is named in ``folders``. The file name itself is ignored."""
    condition = lit(False)
    for name in folders:
        condition |= path.startswith(f"{name}/") | path.contains(f"/{name}/")
    return condition


def detect_iac_tool(path: Column) -> Column:
    """Return the IaC tool that a project file belongs to; null for any other file."""
    name = file_name(path)
    return coalesce(
        *(
            when(name == project_file, tool)
            for project_file, tool in PROJECT_FILES.items()
        )
    )


def is_project_file(path: Column) -> Column:
    """Check whether the file marks the root of a program."""
    return file_name(path).isin(*PROJECT_FILES)


def is_license_file(path: Column) -> Column:
    """Check whether the file name indicates a license, ignoring case and any suffix."""
    return file_name(path).rlike(r"(?i)\A(?:license|licence|copying)")


def is_readme(path: Column) -> Column:
    """Check whether the file is a plain or Markdown README, ignoring case."""
    return file_name(path).rlike(r"(?i)\Areadme(?:\.md)?\z")


def detect_code_language(path: Column) -> Column:
    """Detect a file's programming language from its extension; null if it is not code."""
    return coalesce(
        *(
            when(path.endswith(suffix), language)
            for suffix, language in LANGUAGE_BY_EXTENSION.items()
        )
    )


def repository_of(path: Column) -> Column:
    """Extract the repository id from the top-level folder name; null if that is not a numeric id."""
    return regexp_extract(path, r"\A([0-9]{1,18})/", 1).try_cast("bigint")
