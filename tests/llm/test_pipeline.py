import random

import corpus_pipeline
from tests.llm.corpora import document_rows, sentence, DOCUMENTS

# All texts and the credential are made up for the test.
SECRET = "token = " + "4f" * 20


def made_corpus(folder, spark):
    rng = random.Random(12)

    def good():
        return "\n".join(sentence(rng, rng.randint(8, 20)).capitalize() + "." for _ in range(rng.randint(4, 12)))

    def bad():
        return "\n".join(sentence(rng, 12).upper().replace(" ", "!! ") + "!!" for _ in range(6))

    texts = [good() for _ in range(120)] + [bad() for _ in range(40)]
    benchmark = [sentence(rng, 40), sentence(rng, 30)]
    odd = {"copy": texts[3], "near copy": texts[3] + " more", "leak": good() + "\n" + benchmark[0], "secret": good() + "\n" + SECRET, "bad": bad()}
    rows = document_rows([*texts, *odd.values()])
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 120), 0) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(benchmark)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {name: 160 + k for k, name in enumerate(odd)}


def test_each_stage_does_its_part_and_keeps_clean_documents(spark, tmp_path):
    folder = str(tmp_path)
    ids = made_corpus(folder, spark)
    table, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = table.columns
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.written(stage(spark, table, folder), name)
        kept[name] = {r.doc_id: r for r in table.collect()}
        assert name == "packing" or table.columns == columns
    clean = set(range(120))
    assert set(kept["quality"]) == clean | set(ids.values()) - {ids["bad"]}
    assert set(kept["near_duplicates"]) == clean | {ids["leak"], ids["secret"]}
    assert set(kept["decontamination"]) == set(kept["secrets"]) == set(kept["packing"]) == clean | {ids["secret"]}
    masked = kept["secrets"][ids["secret"]]
    assert SECRET not in masked.text and masked.text.endswith("[secret]") and masked.n_chars == len(masked.text)
    assert all(kept["secrets"][k] == kept["decontamination"][k] for k in clean)


def test_empty_tables_pass_through(spark, tmp_path):
    made_corpus(str(tmp_path), spark)
    table = spark.read.parquet(f"{tmp_path}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, str(tmp_path))
        assert table.count() == 0
