"""Input table schemas and the allowed values of categorical columns."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Catalog schemas after the list and timestamp columns are parsed.
TYPED_CATALOG_SCHEMAS: dict[str, Columns] = {
    "programs": {
        "id": "string",
        "repository": "bigint",
        "directory": "string",
        "solution": "string",
        "language": "string",
        "name": "string",
        "description": "string",
        "runtime": "string",
        "testing": "array<string>",
        "tests": "array<string>",
    },
    "repositories": {
        "id": "bigint",
        "url": "string",
        "downloaded": "boolean",
        "name": "string",
        "description": "string",
        "licenses": "array<string>",
        "redistributable": "boolean",
        "created": "timestamp",
        "updated": "timestamp",
        "pushed": "timestamp",
        "fork": "boolean",
        "forks": "bigint",
        "archive": "boolean",
        "programs": "array<string>",
    },
    "testing_files": {
        "file": "string",
        "language": "string",
        "techniques": "array<string>",
        "keywords": "array<string>",
        "program": "string",
    },
}
# Raw catalog schemas as published, with lists and timestamps stored as strings.
CATALOG_SCHEMAS: dict[str, Columns] = {
    table: {
        name: dtype if dtype in ("bigint", "boolean") else "string"
        for name, dtype in columns.items()
    }
    for table, columns in TYPED_CATALOG_SCHEMAS.items()
}
CATALOG_KEYS = {"programs": "id", "repositories": "id", "testing_files": "file"}
CATALOG_FILES = {
    "programs": "programs.csv",
    "repositories": "repositories.csv",
    "testing_files": "testing-files.csv",
}

TABLE_SCHEMAS: dict[str, Columns] = {
    **CATALOG_SCHEMAS,
    "source_files": {
        "path": "string",
        "repository": "bigint",
        "size": "bigint",
        "content": "string",
    },
    "archived_files": {
        "path": "string",
        "repository": "bigint",
        "size": "bigint",
        "content": "string",
    },
    "intent_votes": {"vote_id": "bigint", "program": "string", "intent": "string"},
    "search_hits": {
        "hit_id": "bigint",
        "repository": "bigint",
        "listing": "string",
        "fetched_at": "timestamp",
        "url": "string",
        "name": "string",
        "description": "string",
        "created": "timestamp",
        "updated": "timestamp",
        "pushed": "timestamp",
        "fork": "boolean",
        "forks": "bigint",
        "archive": "boolean",
    },
    "program_resources": {
        "program": "string",
        "repository": "bigint",
        "name": "string",
        "resource_type": "string",
        "refs": "array<string>",
        "settings": "array<struct<prop:string,val:string>>",
    },
    "resource_changes": {
        "change_id": "bigint",
        "repository": "bigint",
        "program": "string",
        "committed_at": "timestamp",
        "change_type": "string",
        "name": "string",
        "resource_type": "string",
    },
    "program_vectors": {"program": "string", "embedding": "array<float>"},
    "template_edits": {
        "edit_id": "bigint",
        "request_id": "bigint",
        "template_format": "string",
        "language": "string",
        "request": "string",
        "initial_text": "string",
        "expected_text": "string",
        "request_embedding": "array<float>",
        "expected_embedding": "array<float>",
    },
    "scenarios": {
        "scenario_id": "bigint",
        "prompt": "string",
        "difficulty": "int",
        "resource_types": "array<string>",
        "embedding": "array<float>",
    },
    "scan_rules": {
        "rule_id": "bigint",
        "rule_set": "string",
        "label": "string",
        "terms": "array<string>",
        "allowed": "boolean",
    },
    "resource_aliases": {
        "resource_type": "string",
        "solution": "string",
        "provider": "string",
        "shared_type": "string",
        "call_name": "string",
    },
}

# Allowed values for the catalog's tools, languages and testing techniques.
SOLUTIONS = ("AWS CDK", "CDKTF", "Pulumi")
LANGUAGES = (
    "csharp",
    "go",
    "haskell",
    "java",
    "javascript",
    "python",
    "typescript",
    "yaml",
)
TEST_LANGUAGES = ("csharp", "go", "java", "javascript", "python", "typescript")
TECHNIQUES = (
    "awscdk",
    "awscdk_assert",
    "awscdk_snapshot",
    "cdktf",
    "cdktf_snapshot",
    "cdktf_tf",
    "pulumi_crossguard",
    "pulumi_integration",
    "pulumi_unit",
    "pulumi_unit_mocking",
)
PROVIDERS = ("aws", "azure", "gcp")
CHANGE_TYPES = ("add", "modify", "remove")


def to_ddl(columns: Columns) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
