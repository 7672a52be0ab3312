import re
from pathlib import Path

from tallyglass import llm
from tallyglass.llm.queries import read_table, tokenizer_file

TEXT_EXAMPLE, OTHER_EXAMPLE = re.findall(
    r"```python\n(.*?)```",
    Path(llm.__file__).with_name("README.md").read_text(),
    re.DOTALL,
)


def test_text_example_runs(spark, sample_dir):
    namespace = {
        "docs": read_table(spark, sample_dir, "documents"),
        "labels": read_table(spark, sample_dir, "labels"),
        "tokenizer_path": tokenizer_file("byte_bpe_50k.json"),
    }
    exec(TEXT_EXAMPLE, namespace)
    assert namespace["sequences"].selectExpr("max(length(ids))").first()[0] == 4 * 4096


def test_embeddings_and_conversations_example_runs(spark, sample_dir):
    namespace = {
        table: read_table(spark, sample_dir, table)
        for table in ("embeddings", "conversations")
    }
    exec(OTHER_EXAMPLE, namespace)
    assert len(namespace["whitened"].first().whitened) == 32
    assert namespace["dialogues"].count() >= namespace["conversations"].count()
