"""Check query output against hand-computed results on four small synthetic datasets."""

import math
from datetime import UTC, datetime
from itertools import product

import pytest

from stackquarry.registry import get_all_queries
from stackquarry.sources.schemas import LANGUAGES, PROVIDERS, SOLUTIONS
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.comparison import prefetch_query_results
from tests.tables import resource, make_source_file

CDK, PULUMI = "AWS CDK", "Pulumi"
SHOP = "1/cdk.json"
API = "1/api/Pulumi.yaml"
PRIVATE = "2/cdk.json"
LOST = "9/cdk.json"
LOOKUP_TABLES = {
    name: EDGE_CASE_TABLES[name] for name in ("resource_aliases", "scan_rules")
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def catalog_dir(make_tables):
    files = {
        "1/cdk.json": '{"app": "npx ts-node a"}',
        "1/a.ts": "// store\n\nnew s3.Bucket()",
        "1/apix/b.ts": "x",
        "1/api/main.py": "# a\n# b\nc",
        "1/LICENSE": "The MIT\n  License",
        "1/node_modules/m/LICENSE": "proprietary",
        "1/README.md": "Shop shop the",
        "2/a.ts": "y\nz\nw\nv",
        "2/COPYING": "mine",
        "2/x/licence.txt": "mit license",
        "2/readme": "the",
        "3/a.go": "q",
    }
    return make_tables(
        **LOOKUP_TABLES,
        repositories=table(
            "id name description licenses redistributable forks created",
            (
                1,
                "shop",
                "Web shop",
                "['MIT', 'MIT']",
                True,
                12,
                "2020-03-31T23:00:00-02:00",
            ),
            (2, "x", "NA", "[]", False, 0, "2020-12-01"),
            (2, "y", "NA", "[]", False, 0, "2020-12-01"),
        ),
        programs=table(
            "id repository directory solution language description testing tests",
            (
                SHOP,
                1,
                "1",
                CDK,
                "typescript",
                "a small web shop",
                "['awscdk']",
                "['1/t.ts']",
            ),
            (API, 1, "1/api", PULUMI, "python", None, "[]", "[]"),
            (PRIVATE, 2, "2", CDK, "TypeScript", "not a web shop", "['awscdk'", None),
            (LOST, 9, "9", CDK, "typescript", None, None, None),
        ),
        testing_files=table(
            "file language techniques keywords program",
            (
                "1/t.ts",
                "typescript",
                "['awscdk', 'awscdk_assert']",
                "['test(', 'odd']",
                SHOP,
            ),
            ("8/t.py", "yaml", "[]", None, "8/cdk.json"),
        ),
        source_files=[make_source_file(*file) for file in files.items()],
    )


EXPECTED_CATALOG_RESULTS = {
    "analyze_licenses": [
        (1, 1, ["MIT"], True),
        (2, 2, ["MIT", "Other"], False),
        (3, 0, [], False),
    ],
    "training_pairs": [
        (SHOP, "a small web shop", "// store\n\nnew s3.Bucket()\nx", 2, True)
    ],
    "language_stacked_series": [
        ("typescript", CDK, 0, 2, 0, 2),
        ("typescript", PULUMI, 0, 0, 2, 2),
        ("TypeScript", CDK, 1, 1, 0, 1),
        ("TypeScript", PULUMI, 1, 0, 1, 1),
        ("python", CDK, 2, 0, 0, 0),
        ("python", PULUMI, 2, 1, 0, 1),
    ],
    "list_frequencies": [
        ("repositories.licenses", "MIT", 1, 100 / 3),
        ("programs.testing", "awscdk", 1, 50.0),
        ("testing_files.techniques", "awscdk", 1, 50.0),
        ("testing_files.techniques", "awscdk_assert", 1, 50.0),
        ("testing_files.keywords", "test(", 1, 100.0),
        ("testing_files.keywords", "odd", 1, 100.0),
    ],
    "domain_violations": [
        ("programs", "language", "undeclared", "TypeScript", 1),
        ("programs", "testing", "unreadable", "['awscdk'", 1),
        ("testing_files", "language", "undeclared", "yaml", 1),
        ("testing_files", "keywords", "undeclared", "odd", 1),
    ],
    "duplicate_keys": [("repositories", "2", 2, 2, ["name"])],
    "link_tables": [
        (SHOP, 1, CDK, "typescript", "shop", 12, "1/t.ts", "typescript", True),
        (API, 1, PULUMI, "python", "shop", 12, None, None, True),
        (PRIVATE, 2, CDK, "TypeScript", "x", 0, None, None, True),
        (PRIVATE, 2, CDK, "TypeScript", "y", 0, None, None, True),
        (LOST, 9, CDK, "typescript", None, None, None, None, False),
    ],
    "find_orphans": [
        ("program_without_repository", LOST, 1),
        ("test_without_program", "8/t.py", 1),
        ("tested_program_without_test", PRIVATE, 1),
    ],
    "roll_up_program_tests": [
        (SHOP, ["1/t.ts"], ["awscdk", "awscdk_assert"], False, True)
    ],
    "assign_files_to_programs": [
        *(
            (f"1/{name}", SHOP, "1", name)
            for name in ("cdk.json", "a.ts", "apix/b.ts", "LICENSE", "README.md")
        ),
        *(
            (f"2/{name}", PRIVATE, "2", name)
            for name in ("a.ts", "COPYING", "x/licence.txt", "readme")
        ),
        ("1/api/main.py", API, "1/api", "main.py"),
        ("3/a.go", None, None, None),
    ],
    "coverage_rates": [
        ("unlicensed_repositories", 2, 3, 200 / 3),
        ("redistributable_repositories", 1, 3, 100 / 3),
        ("undescribed_repositories", 2, 3, 200 / 3),
        *(
            (f"{kind}_programs", 2, 4, 50.0)
            for kind in ("tested", "undescribed", "redistributable")
        ),
    ],
    "technique_adoption": [(CDK, "typescript", "awscdk", 1, 1, 2, 100.0)],
    "testing_by_popularity": [
        (CDK, "10-99", 1, 1, 1, 1, 100.0),
        (CDK, "0", 1, 1, 1, 1, 100.0),
        (CDK, "unknown", 1, 1, 0, 0, 0.0),
        (PULUMI, "10-99", 1, 1, 0, 0, 0.0),
    ],
    "solution_trend": [
        *((tool, "2020Q2", 1, 1, 100.0) for tool in (CDK, PULUMI)),
        *((tool, "2020Q3", 0, 1, None) for tool in (CDK, PULUMI)),
        (CDK, "2020Q4", 1, 2, 100.0),
        (PULUMI, "2020Q4", 0, 1, 0.0),
    ],
    "redistribution_bias": [
        (CDK, "typescript", 2, 1, 0.5, 0.5, 1.0),
        (PULUMI, "python", 1, 1, 0.25, 0.5, 2.0),
        (CDK, "TypeScript", 1, 0, 0.25, 0.0, 0.0),
    ],
    "code_structure_by_language": [
        (CDK, "typescript", 2, 3, 7, 1, 3.5),
        (PULUMI, "python", 1, 1, 3, 2, 3.0),
    ],
    "catalog_drift": [(SHOP, "runtime", None, "npx ts-node a")],
    "description_coverage": [
        (CDK, 3, 2, 1, 2, 2, 200 / 3),
        (PULUMI, 1, 0, 1, 0, 1, 100.0),
    ],
    "readme_keywords": [
        (1, 1, "shop", 2, 1, 2 * math.log(2)),
        (1, 2, "the", 1, 2, 0.0),
        (2, 1, "the", 1, 2, 0.0),
    ],
    "term_statistics": [
        *(("repositories", word, 1, 1, 1 / 2) for word in ("web", "shop")),
        *(("programs", word, 2, 2, 2 / 8) for word in ("a", "web", "shop")),
        *(("programs", word, 1, 1, 1 / 8) for word in ("small", "not")),
    ],
}

NUMBERS, WITH_BUCKET = range(1, 21), range(8, 14)
BUCKET_ITEMSETS = ("bucket", "bucket,function", "bucket,role", "bucket,function,role")


@pytest.fixture(scope="module")
def resources_dir(make_tables):
    """Write 20 programs with one function each. All but the first have a role, six have a bucket, and 1-8 have tests."""
    programs, resources = [], []
    for n in NUMBERS:
        program, (tool, solution) = f"{n}/cdk.json", (
            ("cdk", CDK) if n <= 10 else ("pulumi", PULUMI)
        )
        programs.append(
            (
                program,
                n,
                str(n),
                solution,
                "typescript",
                "['awscdk']" if n <= 8 else "[]",
            )
        )
        resources.append(
            resource(
                program, "f", f"{tool}:aws:function", ["r"], public=str(n == 1).lower()
            )
        )
        if n > 1:
            resources.append(resource(program, "r", f"{tool}:aws:role", ["b"]))
        if n in WITH_BUCKET:
            settings = {"access": "public-read"} if n == 11 else {}
            resources.append(
                resource(
                    program,
                    "b",
                    f"{tool}:{'gcp' if n == 13 else 'aws'}:bucket",
                    **settings,
                )
            )
    changes = [
        (1, "a", "add", 1),
        (1, "a", "add", 1),
        (2, "a", "add", 7),
        (3, "b", "add", 7),
        (4, "b", "remove", 9),
    ]
    return make_tables(
        **LOOKUP_TABLES,
        repositories=table("id redistributable", *((n, n <= 2) for n in NUMBERS)),
        programs=table("id repository directory solution language testing", *programs),
        program_resources=resources + resources[:3],
        source_files=[make_source_file("1/a.ts", "a\n\nb")],
        scenarios=table(
            "scenario_id difficulty resource_types",
            (1, 2, ["cdk:aws:role", "pulumi:gcp:role", "cdk:aws:queue"]),
            (2, 5, ["cdk:aws:role"]),
            (3, 6, ["unknown"]),
        ),
        resource_changes=table(
            "change_id program change_type committed_at resource_type",
            *(
                (*change, datetime(2020, month, 1, tzinfo=UTC), "cdk:aws:role")
                for *change, month in changes
            ),
        ),
    )


EXPECTED_RESOURCE_RESULTS = {
    "frequent_itemsets": [
        ("function", 1, 20, 1.0),
        ("role", 1, 19, 0.95),
        ("function,role", 2, 19, 0.95),
        *((itemset, itemset.count(",") + 1, 6, 0.3) for itemset in BUCKET_ITEMSETS),
    ],
    "association_rules": [
        ("function", "role", 19, 0.95, 0.95, 1.0),
        ("role", "function", 19, 0.95, 1.0, 1.0),
        *(
            (antecedent, "function", 6, 0.3, 1.0, 1.0)
            for antecedent in ("bucket", "bucket,role")
        ),
        *(
            (antecedent, "role", 6, 0.3, 1.0, 20 / 19)
            for antecedent in ("bucket", "bucket,function")
        ),
    ],
    "missing_companions": [("1/cdk.json", "role", 1, "function", 0.95)],
    "contrast_patterns": [
        ("function", 8, 12, 1.0, 1.0, None),
        *(
            (itemset, 7, 12, 7 / 8, 1.0, 30 / 19)
            for itemset in ("role", "function,role")
        ),
        *((itemset, 1, 5, 1 / 8, 5 / 12, 35 / 18) for itemset in BUCKET_ITEMSETS),
    ],
    "contrast_dependencies": [
        ("function", "role", 7, 12, 1.0, 1.0, None),
        ("role", "bucket", 1, 5, 1 / 7, 5 / 12, 19 * (7 - 30) ** 2 / (7 * 12 * 6 * 13)),
    ],
    "provider_preferences": [
        (CDK, "aws", 10, 10, 22, 100.0),
        (PULUMI, "aws", 9, 9, 20, 90.0),
        (PULUMI, "aws+gcp", 1, 1, 3, 10.0),
    ],
    "coverage_gaps": [
        (
            (*combination, 2, 2, "thin")
            if combination == (CDK, "typescript", "aws")
            else (*combination, 0, 0, "missing")
        )
        for combination in product(SOLUTIONS, LANGUAGES, PROVIDERS)
    ],
    "scenario_coverage_gaps": [
        ("function", 20, 0, 1.0, 0.0, None),
        ("role", 19, 2, 0.95, 1.0, 3.5),
        ("bucket", 6, 0, 0.3, 0.0, None),
        ("queue", 0, 1, 0.0, 0.5, 2.0),
    ],
    "program_complexity": [
        ("1/cdk.json", 1, 0, 0, 2),
        *(
            (f"{n}/cdk.json", *((3, 2) if n in WITH_BUCKET else (2, 1)), 1, None)
            for n in NUMBERS[1:]
        ),
    ],
    "cross_tool_motifs": [("function > role > bucket", [CDK, PULUMI], 6, 6)],
    "anomaly_scores": [
        ("1/cdk.json", 1, 1, 0, 1 / 1.4826, False),
        *((f"{n}/cdk.json", 3, 3, 2, 1 / 1.4826, False) for n in WITH_BUCKET),
        *(
            (f"{n}/cdk.json", 2, 2, 1, 0.0, False)
            for n in NUMBERS[1:]
            if n not in WITH_BUCKET
        ),
    ],
    "rare_settings": [("1/cdk.json", "f", "public", "true", "function", 1, 20, 0.05)],
    "insecure_configurations": [
        ("1/cdk.json", "f", "public", 1, "cdk:aws:function", 20),
        ("11/cdk.json", "b", "public", 11, "pulumi:aws:bucket", 19),
    ],
    "findings_by_tool": [
        ("public", CDK, 10, 1, 0.1, 1 / 11, 1.1),
        ("public", PULUMI, 11, 1, 1 / 11, 0.1, 10 / 11),
    ],
    "findings_by_testing": [
        ("public", True, 8, 1, 1 / 8, 1 / 13, 13 / 8),
        ("public", False, 13, 1, 1 / 13, 1 / 8, 8 / 13),
    ],
    "audit_configurations": [
        *(
            (detector, "public", 1, 2, 1, 1.0, 0.5, 10.0)
            for detector in ("rare_settings", "missing_companions")
        ),
        *(
            (detector, "open_port", 1, 0, 0, 0.0, None, None)
            for detector in ("rare_settings", "missing_companions")
        ),
        ("anomaly_scores", "public", 0, 2, 0, None, 0.0, None),
        ("anomaly_scores", "open_port", 0, 0, 0, None, None, None),
    ],
    "resource_type_trend": [
        ("role", "2020Q1", 1, 0, 0, 1, 1),
        ("role", "2020Q3", 2, 0, 1, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def edits_dir(make_tables):
    x_vector, y_vector, xy_vector = (
        [x, y] + [0.0] * 30 for x, y in ((2.0, 0.0), (0.0, 1.0), (3.0, 4.0))
    )
    edits = table(
        "edit_id request_id template_format language request initial_text expected_text expected_embedding",
        (1, 1, "TF", "hcl", "Add it", "a", "a\nb", xy_vector),
        (2, 1, "CFN", "yaml", "Add it", "a", "a\nb\nc", None),
        (3, 2, "TF", "hcl", "drop IT", "a\nb\nc", "", y_vector),
        (4, 2, "CFN", "yaml", "swap it", "a", "x\ny\nz", [0.0] * 32),
        (5, 2, "CFN", "yaml", "drop it", "a\nb\nc", " ", [1.0]),
        (6, 3, "CDK", "python", "swap", "s3.Bucket(a)", "iam.Role(a)", x_vector),
    )
    return make_tables(
        **LOOKUP_TABLES,
        template_edits=[edit | {"request_embedding": x_vector} for edit in edits],
    )


EXPECTED_EDIT_RESULTS = {
    "cross_format_edits": [("hcl", "yaml", 2, 2.0, 2.5, 1, 0, 1.0)],
    "request_alignment": [
        (1, "TF", 0.6, 0.3),
        (3, "TF", 0.0, 0.3),
        (6, "CDK", 1.0, 1.0),
        *((edit_id, "CFN", None, None) for edit_id in (2, 4, 5)),
    ],
    "request_terms_by_change": [
        ("it", "addition", 2, 5, 1.2),
        ("it", "removal", 2, 5, 1.2),
        ("it", "modification", 1, 5, 0.6),
    ],
    "edited_resource_types": [("CDK", "bucket", 1, 0, 1), ("CDK", "role", 1, 1, 0)],
}


@pytest.fixture(scope="module")
def sources_dir(make_tables):
    files = {f"{n}/cdk.json": "" for n in range(1, 7)} | {
        f"{n}/a.ts": "s3.Bucket(iam.Role())" for n in range(1, 6)
    }
    files |= {
        "1/test/t.ts": "@aws-cdk/assert",
        "6/a.ts": "s3.Bucket()\n// iam.Role()",
        "7/cdktf.json": "",
    }
    files |= {
        "6/x/Pulumi.yaml": "",
        "6/x/a.py": "s3.Bucket()",
        "8/Pulumi.yml": "",
        "8/a.go": "sqs.NewQueue()",
    }
    return make_tables(
        **LOOKUP_TABLES,
        source_files=[make_source_file(*file) for file in files.items()],
    )


EXPECTED_SOURCE_RESULTS = {
    "mine_source_patterns": [
        ("bucket", CDK, 6, 1, 1.0, 0.75),
        ("bucket", PULUMI, 1, 0, 0.5, 0.75),
        *((itemset, CDK, 5, 1, 5 / 6, 5 / 12) for itemset in ("role", "bucket,role")),
        *((itemset, PULUMI, 0, 0, 0.0, 5 / 12) for itemset in ("role", "bucket,role")),
    ]
}
EXPECTED_BY_FIXTURE = {
    "catalog_dir": EXPECTED_CATALOG_RESULTS,
    "resources_dir": EXPECTED_RESOURCE_RESULTS,
    "edits_dir": EXPECTED_EDIT_RESULTS,
    "sources_dir": EXPECTED_SOURCE_RESULTS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    yield from prefetch_query_results(request, spark, get_all_queries())


def normalize_rows(rows) -> list[tuple]:
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("folder", "name"),
    [
        (folder, name)
        for folder in EXPECTED_BY_FIXTURE
        for name in EXPECTED_BY_FIXTURE[folder]
    ],
)
def test_query_matches_hand_computed_results(results, folder, name):
    actual_rows = results[name, folder].result().to_pylist()
    assert normalize_rows(row.values() for row in actual_rows) == normalize_rows(
        EXPECTED_BY_FIXTURE[folder][name]
    )
