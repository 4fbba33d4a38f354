"""Prediction export: dense row numbers in the stated order, and a lossless read back."""

import json

from postlab.operators import model as M
from postlab.plans import publishing
from postlab.sources import tables


def test_export_round_trip(spark, small_dir, scratch_dir):
    model = M.load_text_model(tables.models(spark, small_dir), tables.model_terms(spark, small_dir))
    rows = tables.incoming(spark, small_dir).where(
        "target IS NOT NULL AND ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL"
    ).select("target", "ids", "user", "text")
    scored = M.score(rows, model, keep_vectors=True)
    publishing.export_predictions(scored, f"{scratch_dir}/export")
    back = publishing.read_export(spark, f"{scratch_dir}/export").orderBy("row_index").collect()
    assert [r["row_index"] for r in back] == list(range(rows.count()))
    keys = [(r["ids"], r["text"], r["user"], r["target"]) for r in back]
    assert keys == sorted(keys)
    want = {(r["ids"], r["text"]): r for r in scored.select("ids", "text", "words", "probability", "label").collect()}
    for r in back:
        w = want[(r["ids"], r["text"])]
        assert json.loads(r["words"]) == w["words"]
        assert r["probability"] == w["probability"]
        assert r["label"] == w["label"]
    publishing.publish_export(spark, f"{scratch_dir}/export", "predictions", f"{scratch_dir}/published")
    from postlab.operators import storage

    published = storage.read_committed(spark, f"{scratch_dir}/published/predictions", fmt="csv", header="true",
                                       multiLine="true", escape='"')
    assert published.count() == len(back)
