import re
from pathlib import Path

from ripplefeed import llm
from ripplefeed.llm.plans import read_table
from tests.llm.corpus import SCHEMAS


def test_readme_example_runs(spark, sample_dir, tmp_path):
    for name in SCHEMAS:
        read_table(spark, sample_dir, name).createOrReplaceTempView(name)
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark}
    exec(example.replace("hdfs:///warehouse", str(tmp_path)), namespace)
    byte_counts = [
        namespace[name].selectExpr("sum(octet_length(ids))").first()[0]
        for name in ("sequences", "encoded")
    ]
    assert byte_counts[0] == byte_counts[1] > 0
