"""The command-line runner lists and runs queries by name."""

import pytest

from basketry.__main__ import available, main
from basketry.plans.stages import Context, Params


def test_list_names_jobs_and_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"full_rebuild", "department_totals", "segment_profiles", "association_rules"} <= set(names)
    assert names == available()


def test_runs_a_query(spark, edge_root, capsys):
    assert main(["fact_orders", edge_root, "--show", "5"]) == 0
    assert "basket_size" in capsys.readouterr().out


def test_parameters_are_checked_and_reach_the_job(spark, edge_root, capsys):
    assert Params.parse(["min_support=1", "ks=(2, 3)", "seed_product_name=12"]) == Params(
        min_support=1.0, ks=(2, 3), seed_product_name="12")
    for wrong in ("min_suport=1", "cluster_files=2.5", "ks=3"):
        with pytest.raises(ValueError):
            Params.parse([wrong])
    assert main(["mine_association_rules", edge_root, "--set", "min_support=0.9"]) == 0
    assert "|antecedent" in capsys.readouterr().out
    store = Context(spark, edge_root).store
    assert store.table("mart_association_rules").filter("support < 0.9").isEmpty()
