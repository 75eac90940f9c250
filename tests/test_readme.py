"""Check that the operator example in the README runs as written."""

import re
from pathlib import Path

from tests.support import to_multiset


def test_operator_example(spark, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    example = re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL)[-1]
    for location in ("warehouse", "prices.csv"):
        example = example.replace(f'"{location}"', repr(str(tmp_path / location)))
    (tmp_path / "prices.csv").write_text("item,price\ntea,2.5\ntea,3\njam,free\n")
    namespace = {"spark": spark}

    exec(example, namespace)

    assert to_multiset(namespace["warehouse"].read("marts", "prices")) == to_multiset(
        [("tea", 2.5)]
    )
