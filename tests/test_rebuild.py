"""End-to-end tests for resuming a failed rebuild and running CLI commands on its outputs."""

from __future__ import annotations

import pytest

from cartloom import cli
from cartloom.plans import rebuild
from cartloom.plans.definitions import definition_sql
from cartloom.sources.store import TableStore

SEGMENTED_BASKETS_SQL = """
SELECT order_id
FROM ({baskets}) JOIN raw_orders USING (order_id) JOIN ({customers}) USING (customer_id)
"""


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("build"))


@pytest.fixture(scope="module")
def resumed(spark, awkward, output):
    """Fail a rebuild in its eighth stage, resume it and return the stage summary rows."""

    def fail_stage(*_):
        raise RuntimeError("stopped halfway")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="halfway"
    ):
        patch.setattr(rebuild, "run_segment_mining", fail_stage)
        cli.main(["rebuild", "--extracts", awkward, "--output", output])
    return rebuild.RebuildPipeline(spark, awkward, output).run().collect()


@pytest.mark.usefixtures("resumed")
def test_downstream_stages_use_derived_groups_and_clusters(spark, awkward, output):
    pipeline = rebuild.RebuildPipeline(spark, awkward, output)
    loaded_df = pipeline.warehouse.read("dim_category_group")
    derived_df = pipeline.taxonomy.read("category_groups")
    assert sorted(loaded_df.collect()) == sorted(derived_df.collect())
    clusters = {
        str(row.cluster_id)
        for row in pipeline.segments.read("cluster_profiles").collect()
    }
    assert {
        row.segment for row in pipeline.rules.read("segment_rule_summary").collect()
    } == clusters


@pytest.mark.usefixtures("resumed")
def test_resume_rejects_different_extracts(spark, output, tmp_path):
    with pytest.raises(ValueError, match="belongs to a build of"):
        rebuild.RebuildPipeline(spark, str(tmp_path), output).run()


@pytest.mark.usefixtures("resumed")
def test_evaluate_accepts_cutoff_and_length_options(spark, output, tmp_path):
    input_args = [
        f"--{name}={output}/{name}" for name in ("warehouse", "rules", "segments")
    ]
    cli.main(
        [
            "evaluate",
            *input_args,
            f"--output={tmp_path}",
            "--cutoff=2018-01-01",
            "--length=3",
        ]
    )
    results = TableStore(spark, str(tmp_path)).snapshot()
    assert "precision_at_3" in results.tables["comparison"].columns
    assert (
        results.tables["sample_lists"].rows,
        results.tables["significance"].rows,
    ) == (120, 5)
    assert (
        max(row.top_3.count("|") for row in results.read("sample_lists").collect()) == 2
    )
