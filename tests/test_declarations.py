"""Check resources parsed from source code against manually derived results and tool-reported resources."""

import pytest

from stackquarry.functions.scanning import scan_declarations
from stackquarry.plans.corpus.source_code import (
    parse_archived_resources,
    parse_program_resources,
    resource_baskets,
)
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.tables import make_source_file, read_parquet_rows, collect_sorted_tuples

# The same synthetic architecture in every supported language, with intentional lookalikes that the parser must ignore.
SOURCES = {
    "1/app.ts": """
        /* const old = new s3.Bucket(this, 'old'); */
        log("new s3.Bucket(this, 'quoted')");
        const store: s3.Bucket = new aws.s3.Bucket('files', { url: 'https://x/(', days: 7 }); // sqs.Queue(
        new lambda.Function(this, 'worker', { environment: wrap(wrap({ BUCKET: store.bucketName })) });
    """,
    "2/app.py": '''
        """It's s3.Bucket(self, "documented")."""
        self.store = s3.Bucket(self, "files", url="https://x/(", days=7)  # sqs.Queue(self, "off")
        handler = lambda.Function(
            self, "worker",
            depends_on=[self.store],
        )
    ''',
    "3/main.go": """
        store, err := s3.NewBucket(stack, jsii.String("files"), &Props{"url": "https://x/(", days: 7})
        lambda.NewFunction(stack, "worker", Args{"dependsOn": List(store)})
    """,
    "4/Store.java": 'var store = new s3.Bucket(scope, "files", args().with("url", "https://x/(").with("days", 7));',
    "4/Worker.java": 'var job = new lambda.Function(scope, "worker", args().dependsOn(store',
    "5/Stack.cs": """
        var store = new S3.Bucket(this, "files", new() { @url = "https://x/(", days = 7 });\r
        var job = new Lambda.Function(this, "worker", new() { DependsOn = new[] { store } });\r
    """,
    "6/Pulumi.yaml": """\
name: demo
resources:
  files:
    type: pulumi:aws:bucket
    properties:
      url: "https://x/("

      days: 7
# off:
  worker:
    type: pulumi:aws:function
    properties:
      bucket: ${files.id}
outputs:
  shown:
    type: pulumi:aws:queue
""",
}


def test_parses_same_resources_in_every_language(spark, make_tables):
    programs = [
        f"{repository_id}/{'Pulumi.yaml' if repository_id == 6 else 'cdk.json'}"
        for repository_id in range(1, 7)
    ]
    data_dir = make_tables(
        source_files=[make_source_file(path, text) for path, text in SOURCES.items()],
        programs=[{"id": program, "directory": program[0]} for program in programs],
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    parsed_rows = parse_program_resources(spark, data_dir).collect()
    for program in programs:
        rows = [row for row in parsed_rows if row.program == program]
        assert {
            row.name: (row.shared_type, dict(row.settings), row.refs) for row in rows
        } == {
            "files": ("bucket", {"url": "https://x/(", "days": "7"}, []),
            "worker": ("function", {}, ["files"]),
        }, program


@pytest.mark.parametrize(
    ("language", "code"),
    [
        (
            "typescript",
            "import { Role, Bucket } from 'aws-cdk-lib/aws-s3'; new Bucket(this, 'b', { days: 7 })",
        ),
        (
            "typescript",
            "import { Bucket as Store } from 'lib/s3'; new Store(this, 'b', { days: 7 })",
        ),
        (
            "typescript",
            "import * as store from 'lib/s3'; new store.Bucket(this, 'b', { days: 7 })",
        ),
        (
            "javascript",
            "const { Bucket: Store } = require('lib/s3'); new Store(this, 'b', { days: 7 })",
        ),
        (
            "javascript",
            "const store = require('lib/s3'); new store.Bucket(this, 'b', { days: 7 })",
        ),
        (
            "python",
            "from lib.s3 import (Role,\n Bucket as Store)\nStore(self, 'b', days=7)",
        ),
        ("python", "from lib import s3 as store\nstore.Bucket(self, 'b', days=7)"),
        ("python", "import lib.s3 as store\nstore.Bucket(self, 'b', days=7)"),
        (
            "java",
            'import lib.s3.Bucket; Bucket.Builder.create(this, "b").days(7).build(); log.days(8);',
        ),
        (
            "java",
            'import lib.s3.*; new Bucket(this, "b", Props.builder().days(7).build());',
        ),
        (
            "csharp",
            'using Store = Lib.S3.Bucket; new Store(this, "b", new() { days = 7 });',
        ),
        (
            "go",
            'import store "code.example/s3"\nstore.NewBucket(scope, jsii.String("b"), &Args{days: 7})',
        ),
    ],
)
def test_resolves_imports_and_builder_chains(language, code):
    (declaration,) = scan_declarations(
        f"{code}\nQueue(this, 'not imported')",
        language,
        {"s3.bucket", "sqs.queue"},
        True,
    )
    assert (declaration.spelling, declaration.name, declaration.settings) == (
        "s3.bucket",
        "b",
        [("days", "7")],
    )


def test_duplicate_computed_and_nested_declarations_each_produce_a_row(
    spark, make_tables
):
    source_code = """
        const store = new s3.Bucket(this, 'main', { before: 1, deep: %s, after: 2 });
        new lambda.Function(this, 'main', { source: store, logs: new s3.Bucket(this, 'a' + b, { public: true }) });
        const store = new s3.Bucket(this, computed);
        new iam.Role(this, 'reader', { on: store.arn });
    """ % ("f(" * 100 + ")" * 100)
    data_dir = make_tables(
        source_files=[
            make_source_file("1/a.ts", source_code),
            make_source_file("1/b.ts", "new s3.Bucket(this, 'main');"),
        ],
        programs=[{"id": "1/cdk.json", "directory": "1"}],
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    resources_df = parse_program_resources(spark, data_dir)
    assert collect_sorted_tuples(
        resources_df, "path", "position", "name", "settings", "refs", "targets"
    ) == [
        ("1/a.ts", 1, "main", [("before", "1"), ("after", "2")], [], []),
        (
            "1/a.ts",
            2,
            "main",
            [],
            ["main", "s3.bucket#3"],
            [("1/a.ts", 1, "main"), ("1/a.ts", 3, "s3.bucket#3")],
        ),
        ("1/a.ts", 3, "s3.bucket#3", [("public", "true")], [], []),
        ("1/a.ts", 4, "store", [], [], []),
        ("1/a.ts", 5, "reader", [], ["store"], [("1/a.ts", 4, "store")]),
        ("1/b.ts", 1, "main", [], [], []),
    ]


@pytest.mark.parametrize("parse", [parse_program_resources, parse_archived_resources])
def test_parsed_resources_match_tool_reported_resources(spark, sample_dir, parse):
    parsed_by_key = {
        (row.program, row.name): row for row in parse(spark, sample_dir).collect()
    }
    shared_types = {
        row["resource_type"]: row["shared_type"]
        for row in read_parquet_rows(f"{sample_dir}/resource_aliases.parquet")
    }
    programs = {program for program, _ in parsed_by_key}
    reported_rows = [
        row
        for row in read_parquet_rows(f"{sample_dir}/program_resources.parquet")
        if row["program"] in programs and row["resource_type"] in shared_types
    ]
    matched_pairs = [
        (row, parsed_by_key[key])
        for row in reported_rows
        if (key := (row["program"], row["name"])) in parsed_by_key
    ]

    def compute_match_rate(predicate) -> float:
        return sum(
            predicate(reported, parsed) for reported, parsed in matched_pairs
        ) / len(matched_pairs)

    def get_known_refs(row):
        return {
            name
            for name in row["refs"] or []
            if (row["program"], name) in parsed_by_key
        }

    def get_settings(row):
        return {(setting["prop"], setting["val"]) for setting in row["settings"] or []}

    # An exact match is impossible: tools also report implicit resources, and the sources come from a later checkout.
    assert len(matched_pairs) / len(reported_rows) > 0.8
    assert (
        compute_match_rate(
            lambda reported, parsed: shared_types[reported["resource_type"]]
            == parsed.shared_type
        )
        > 0.99
    )
    assert (
        compute_match_rate(
            lambda reported, parsed: get_settings(reported) == set(parsed.settings)
        )
        > 0.9
    )
    assert (
        compute_match_rate(
            lambda reported, parsed: get_known_refs(reported) == get_known_refs(parsed)
        )
        > 0.9
    )


def test_finds_declarations_after_long_pathological_lines(spark, make_tables):
    # Synthetic malformed lines, each of which causes quadratic runtime or a stack overflow with a naive regex.
    fillers = ['\\"', "log.info(", "a.", "a = ", "x", " ", "((", "dependsOn: ", "'a', "]
    files = [
        make_source_file(
            f"1/{index}.ts",
            f"log.info({filler * 200_000}\nconst found = new s3.Bucket(this, 'b{index}');",
        )
        for index, filler in enumerate(fillers)
    ]
    data_dir = make_tables(
        source_files=files,
        programs=[{"id": "1/cdk.json", "directory": "1"}],
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    assert parse_program_resources(spark, data_dir).count() == len(fillers)
    assert resource_baskets(spark, data_dir).first().n_calls == len(fillers)
