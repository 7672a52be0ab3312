import re
from pathlib import Path


def test_readme_example_runs(spark, sample_dir):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data_dir": sample_dir}
    exec(example, namespace)
    assert all(
        namespace[name].collect()
        for name in ("daily", "logged", "verdicts", "tests", "interval", "scores")
    )
