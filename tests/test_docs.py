"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from ripplefeed.plans.catalog import PLANS, get_summary
from ripplefeed.schemas import INPUT_TABLES, ORDER
from tests.support import to_multiset, create_dataframe, make_order

REPO_ROOT = Path(__file__).parents[1]


def test_every_plan_is_documented_with_its_summary():
    text = " ".join((REPO_ROOT / "docs" / "jobs.md").read_text().split())
    assert re.findall(r"### (\w+)", text) == list(PLANS)
    assert [
        name
        for name, plan in PLANS.items()
        if f"### {name} {get_summary(plan)}" not in text
    ] == []


def test_every_input_column_is_documented():
    documented_names = set(
        re.findall(r"`(\w+)`", (REPO_ROOT / "docs" / "tables.md").read_text())
    )
    assert {
        name
        for table, schema in INPUT_TABLES.items()
        for name in (table, *schema.names)
    } <= documented_names


def test_readme_examples_run(spark, tmp_path):
    create_dataframe(
        spark, [make_order(1, region="WA"), make_order(2)], ORDER
    ).createOrReplaceTempView("master_orders")
    create_dataframe(
        spark, [make_order(2, customer="Ada Bo")], ORDER
    ).createOrReplaceTempView("corrections")
    namespace = {"spark": spark}
    for example in re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example.replace("hdfs:///warehouse", str(tmp_path)), namespace)
    assert to_multiset(namespace["target"].rows()) == to_multiset(
        [(2, "Ada"), (2, "Bo")]
    )
