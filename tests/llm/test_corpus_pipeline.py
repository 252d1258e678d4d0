import os

import corpus_pipeline
from tests.llm.rows import documents, sentence


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    clean = [(5000 + i, "clean.example", sentence(9000 + i, 80)) for i in range(30)]
    rows = [(key, text, None, source, len(text or "")) for key, source, text in documents() + clean]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, sentence(9000, 20))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == [*docs.columns, "tokens"]
    kept = {r.doc_id: r for r in result.collect()}
    assert {key for key, _, _ in clean} <= set(kept)
    assert kept[5001].text == clean[1][2] and kept[5001].tokens.ids
    assert kept[5000].text.strip() == " ".join(clean[0][2].split(" ")[20:]).strip()
    assert len([k for k in kept if 10 <= k < 68]) < 58
