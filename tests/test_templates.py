"""Tests for resource parsing, edit classification and size metrics on synthetic templates with hand-computed results."""

import pytest

from stackquarry.plans.semantics import template_structure
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.tables import resource, make_source_file, collect_sorted_tuples

TEMPLATES = {
    "hcl": """\
# resource "cdk:aws:queue" "off" {}
resource "cdk:aws:function" "worker" {
  memory = 128
  source = "${aws_bucket.files.arn}/#x"
  tags = { team = "a" }
  depends_on = [worker, gone]
}

resource "aws_bucket" "files" {
  note = "resource \\"x\\" \\"y\\" {"
  rule { days = 3 }
  public = true // for now
}
""",
    "yaml": """\
Resources:\r
  worker:\r
    type: cdk:aws:function # "kept"
    memory: 128
    tags:
      type: a
    dependsOn:
    - files
    - gone
#  off:
  files:
    type: aws_bucket
    properties:
      note: 'resource \\"x\\" \\"y\\" {'
      public: true
Outputs:
  shown:
    type: cdk:aws:queue
""",
    "python": """\
job = lambda.Function(scope, "worker", memory=128, label="a" + b, tags={"team": "a"}, source=store.arn)
store = s3.Bucket(scope, "files", note='resource \\"x\\" \\"y\\" {', public="true")  # sqs.Queue(scope, "off")
link = other.Link(scope, "unknown", depends_on=[job])
""",
    "typescript": """\
const job = new lambda.Function(scope, 'worker', { memory: 128, tags: { team: 'a' }, dependsOn: [store, link] });
const store = new s3.Bucket(scope, 'files', { note: 'resource \\"x\\" \\"y\\" {', public: true /* , port: 22 */ });
const link = new other.Link(scope, 'unknown', {});
""",
}
BUCKET_HCL = 'resource "bucket" "a" {\n  size = 1\n  public = false\n}\n'
QUEUE_HCL = 'resource "queue" "a" {\n}\n'


def edit(
    edit_id: int,
    language: str,
    initial_text: str | None,
    expected_text: str | None = None,
) -> dict:
    texts = {"initial_text": initial_text, "expected_text": expected_text}
    return {
        "edit_id": edit_id,
        "request_id": 0,
        "template_format": "TF",
        "language": language,
        **texts,
    }


@pytest.fixture
def with_edits(make_tables):
    lookup_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("resource_aliases", "scan_rules")
    }
    return lambda *edits, **tables: make_tables(
        template_edits=list(edits), **lookup_tables, **tables
    )


def test_parses_equivalent_resources_across_languages(spark, with_edits):
    edits = [
        edit(edit_id, *template) for edit_id, template in enumerate(TEMPLATES.items())
    ]
    edits += [
        edit(8, "go", 's3.Bucket(scope, "other language")'),
        edit(9, "python", None, "s3.Bucket(a)\ns3.Bucket(a)"),
    ]
    resources_df = template_structure.parse_template_resources(
        spark, with_edits(*edits)
    )
    resource_types = [("cdk:aws:function", "aws_bucket")] * 2 + [
        ("lambda.Function", "s3.Bucket")
    ] * 2
    bucket_settings = ['note=resource \\"x\\" \\"y\\" {', "public=true"]
    expected = [
        (9, "expected", position, "s3.Bucket", None, [], []) for position in (1, 2)
    ]
    for edit_id, (function_type, bucket_type) in enumerate(resource_types):
        expected += [
            (edit_id, "initial", 1, function_type, "worker", ["memory=128"], ["files"]),
            (edit_id, "initial", 2, bucket_type, "files", bucket_settings, []),
        ]
    assert collect_sorted_tuples(resources_df) == sorted(expected, key=repr)


def test_classifies_edits_by_mutation_type(spark, with_edits):
    expected_by_text = {
        f"# moved\r\n{QUEUE_HCL}{BUCKET_HCL}{BUCKET_HCL}": (0, 0, 0, [], "none"),
        f'{BUCKET_HCL}{QUEUE_HCL}resource "queue" "b" {{}}': (
            1,
            0,
            0,
            [],
            "add_resource",
        ),
        QUEUE_HCL: (0, 1, 0, [], "remove_resource"),
        BUCKET_HCL.replace("1", "2")
        + QUEUE_HCL: (0, 0, 1, ["size"], "modify_property"),
        BUCKET_HCL.replace("false", "true")
        + QUEUE_HCL.replace("{", "{ a = 1"): (
            0,
            0,
            2,
            ["a", "public"],
            "change_security_setting",
        ),
        BUCKET_HCL.replace("size", "area"): (0, 1, 1, ["area", "size"], "mixed"),
    }
    edits = [
        edit(edit_id, "hcl", BUCKET_HCL + QUEUE_HCL, text)
        for edit_id, text in enumerate(expected_by_text)
    ]
    mutations_df = template_structure.edit_mutation_types(
        spark, with_edits(*edits, edit(8, "go", "", ""), edit(9, "hcl", ""))
    )
    assert [row[2:] for row in collect_sorted_tuples(mutations_df)] == [
        *expected_by_text.values(),
        (0, 0, 0, [], "none"),
    ]


def test_computes_same_metrics_for_templates_and_programs(spark, with_edits):
    data_dir = with_edits(
        *(
            edit(edit_id, "hcl", text)
            for edit_id, text in enumerate([TEMPLATES["hcl"], QUEUE_HCL, None])
        ),
        edit(3, "yaml", " \r\n# nothing"),
        programs=[
            {"id": "1/cdk.json", "directory": "1", "solution": tool, "language": "go"}
            for tool in ("b", "a", "NA")
        ],
        program_resources=[
            resource("1/cdk.json", "x", refs=["y"]),
            resource("1/cdk.json", "y"),
        ],
        source_files=[make_source_file("1/main.go", "a\n\nb\nc")],
    )
    assert collect_sorted_tuples(
        template_structure.compare_tool_structure(spark, data_dir)
    ) == [
        ("program", "a", "go", 1, 3, 2, 1, 2.0, 1.5, 0.5),
        ("template", "TF", "hcl", 2, 14, 3, 1, 1.5, 14 / 3, 1 / 3),
        ("template", "TF", "yaml", 1, 1, 0, 0, 0.0, None, None),
    ]


def test_parses_uncommon_property_and_reference_syntax(spark, make_tables):
    cases = {
        "a property called Type": (
            "yaml",
            "  B:\n    Type: T\n    Properties:\n      Type: String\n",
        ),
        "properties in braces": (
            "yaml",
            "  B:\n   Type: T\n   Properties: {Public: true, In: {X: 1},\n  N: 'a, }'}",
        ),
        "a resource in braces": (
            "yaml",
            '  B: {"Type": "T", DependsOn: [A, Z], Properties: {L: [{X: 1}], Size: 2}}\n',
        ),
        "an attribute as a list": (
            "yaml",
            "  B:\n    Type: T\n    Arn:\n      Fn::GetAtt:\n      - A\n      - Arn\n",
        ),
        "a heredoc": (
            "hcl",
            'resource "T" "B" {\n  policy = <<EOF\n{"on": "${T.A.arn}"}\nEOF\n  size = 2\n}',
        ),
        "a long string": (
            "python",
            's3.Bucket(self, "B", note="""hi""", path=r"a{a}", plain=f"{{a}}")',
        ),
        "a formatted string": ("python", 's3.Bucket(self, "B", on=f"{a.arn}/*")'),
    }
    prefixes = {
        "yaml": "Resources:\n  A:\n    Type: T\n",
        "hcl": 'resource "T" "A" {}\n',
        "python": 'a = s3.Bucket(self, "A")\n',
    }
    edits = [
        {
            "edit_id": edit_id,
            "language": language,
            "initial_text": prefixes[language] + text,
        }
        for edit_id, (language, text) in enumerate(cases.values())
    ]
    edits[0]["expected_text"] = edits[0]["initial_text"].replace("String", "Number")
    data_dir = make_tables(
        template_edits=edits, resource_aliases=EDGE_CASE_TABLES["resource_aliases"]
    )
    resources_df = template_structure.parse_template_resources(spark, data_dir)
    result_df = resources_df.filter("name = 'B' AND side = 'initial'").orderBy(
        "edit_id"
    )
    assert dict(
        zip(
            cases,
            result_df.select("resource_type", "settings", "refs").collect(),
            strict=True,
        )
    ) == {
        "a property called Type": ("T", ["Type=String"], []),
        "properties in braces": ("T", ["N=a, }", "Public=true"], []),
        "a resource in braces": ("T", ["Size=2"], ["A"]),
        "an attribute as a list": ("T", [], ["A"]),
        "a heredoc": ("T", ["size=2"], ["A"]),
        "a long string": ("s3.Bucket", ["note=hi", "path=a{a}", "plain={a}"], []),
        "a formatted string": ("s3.Bucket", [], ["A"]),
    }
    mutations_df = template_structure.edit_mutation_types(spark, data_dir)
    assert collect_sorted_tuples(mutations_df, "changed_props", "mutation_type") == [
        (["Type"], "modify_property")
    ]
