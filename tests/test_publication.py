from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgermill import plans
from ledgermill.schemas import CHART, POSTINGS
from ledgermill.sources.editions import replace_folder_contents
from ledgermill.sources.filesystem import Folder
from tests.helpers import SimulatedCrash, make_df, jan, collect_sorted_rows
from tests.small_bank import JANUARY


def test_restatement_replaces_published_report_for_external_readers(spark, bank):
    def read_published_balances():
        table = pq.read_table(urlparse(plans.published_report_path(bank)).path)
        return sorted(
            zip(
                table["ledger_account"].to_pylist(),
                table["balance_out_total"].to_pylist(),
            )
        )

    plans.restate_f101(bank, JANUARY)
    assert read_published_balances() == [
        ("30102", 1400),
        ("30110", 684),
        ("30111", 2084),
    ]
    plans.append_rows(
        bank, POSTINGS, make_df(spark, POSTINGS, [(5, jan(30), 2, 1, 10.0, 10.0)])
    )
    plans.truncate_reload(
        bank, CHART, bank.read(CHART).where("ledger_account != 30110")
    )
    plans.restate_f101(bank, JANUARY)
    assert read_published_balances() == [("30102", 1410), ("30111", 2094)]


def test_failed_publish_preserves_previous_version(spark, tmp_path, monkeypatch):
    location = f"{tmp_path}/report"
    original_rename = Folder.rename

    def fail_on_staging_rename(folder, name, new_name):
        if "draft" in name:
            raise SimulatedCrash("power cut")
        original_rename(folder, name, new_name)

    replace_folder_contents(spark.range(2), location)
    monkeypatch.setattr(Folder, "rename", fail_on_staging_rename)
    with pytest.raises(SimulatedCrash):
        replace_folder_contents(spark.range(5), location)
    assert collect_sorted_rows(spark.read.parquet(location)) == [(0,), (1,)]
