from tallyglass.llm.words import sanitized_text


def test_malformed_bytes_become_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(sanitized_text())
        .first()
        .text
        == "a�b"
    )
