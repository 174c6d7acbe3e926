"""The champion's files, registration and retraining."""

import glob
import json
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rarewatch.plans import selection_jobs
from rarewatch.sources import tables


def copied(folder, to, **changed):
    """The tables of ``folder`` under ``to``, some of them replaced."""
    for name in tables.TABLE_NAMES:
        if name in changed:
            changed[name].write.parquet(f"{to}/{name}.parquet")
        else:
            os.symlink(f"{folder}/{name}.parquet", f"{to}/{name}.parquet")
    return str(to)


def test_champion_comes_back_from_its_files(spark, sf001, tmp_path):
    metrics, base = selection_jobs._finalized(spark, sf001, "boost_depth5_weighted")
    want, got = metrics.first(), selection_jobs.champion_summary(spark, base).first()
    same = ["champion_model_name", "selected_trial_number", "validation_objective_pr_auc", "deployment_threshold",
            "threshold_source", "pr_auc", "business_cost"]
    assert [got[c] for c in same] == [want[c] for c in same]
    changed = shutil.copytree(base.removeprefix("file:"), tmp_path / "files")
    (part,) = glob.glob(f"{changed}/champion_config/part*")
    with open(part) as f:
        config = json.load(f)
    for crc in glob.glob(f"{changed}/champion_config/.*.crc"):
        os.remove(crc)
    with open(part, "w") as f:
        json.dump(dict(reversed(config.items())) | {"deployment_threshold": 0.77}, f, indent=2)
    assert selection_jobs.champion_summary(spark, str(changed)).first()["deployment_threshold"] == 0.77
    new = selection_jobs.register_champion(spark, sf001, files=str(changed)).where("registered_name = 'fraud-boost'").first()
    assert new["threshold"] == 0.77 and new["stage"] == "None"
    with pytest.raises(AnalysisException):
        selection_jobs.champion_summary(spark, str(tmp_path / "none"))


@pytest.mark.parametrize("keep", ["stage != 'Production'", "false"])
def test_registers_without_a_production_version(spark, sf001, tmp_path, keep):
    versions = tables.model_versions(spark, sf001)
    left = versions.where(keep)
    folder = copied(sf001, tmp_path, model_versions=left)
    got = selection_jobs.register_champion(spark, folder, "fraud-new").where("registered_name = 'fraud-new'").collect()
    top = left.agg(F.coalesce(F.max("version_id"), F.lit(0))).first()[0]
    assert [(r["version"], r["version_id"]) for r in got] == [(1, top + 1)]
