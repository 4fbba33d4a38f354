"""Physical-plan properties the jobs are designed for, read from ``explain``."""

import contextlib
import io

from postlab.plans import corpus, scoring


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _hash_exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning("))


def test_scoring_is_narrow_and_pruned(spark, small_dir):
    plan = _plan(scoring.predict(spark, small_dir))
    assert _hash_exchanges(plan) == 0
    assert "PushedFilters: [IsNotNull(target), IsNotNull(ids), IsNotNull(user), IsNotNull(text)]" in plan
    assert "ReadSchema: struct<target:tinyint,ids:bigint,user:string,text:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_vocabulary_is_a_bounded_top_k(spark, small_dir):
    plan = _plan(corpus.fit_vocabulary(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan


def test_explanations_rank_inside_the_distinct_shuffle(spark, small_dir):
    plan = _plan(scoring.explain_prediction(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    # one shuffle for the distinct posts; the per-term aggregate and the ranking window reuse it,
    # and the window keeps only the top ranks per post as it goes
    assert _hash_exchanges(plan) == 1
    assert "WindowGroupLimit" in plan


def test_sessions_pre_aggregate_before_the_author_window(spark, small_dir):
    plan = _plan(corpus.user_sessions(spark, small_dir))
    keys = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    # raw rows are shuffled by (author, time bucket) after a map-side partial aggregate;
    # only the per-bucket summaries are shuffled by author for the window
    assert len(keys) == 2
    assert "partial_min" in plan
