"""Test the physical plans of report queries whose findings are too large to broadcast."""

import re

import pyarrow as pa
import pytest

from conceptspace.llm import queries
from conceptspace.sources.scratch import session_setting
from tests.llm import corpus

SHUFFLED_COLUMNS = re.compile(r"\) Exchange\nInput \[\d+\]: \[(.*)\]")


@pytest.mark.parametrize(
    "report",
    [
        queries.license_scan,
        queries.secret_scan,
        queries.benchmark_leaks,
        queries.near_dedup,
    ],
)
def test_findings_join_does_not_shuffle_text_column(spark, folder_of, capsys, report):
    rows = corpus.make_documents(["released under the MIT license", None])
    data_dir = folder_of(
        documents=rows, benchmark=pa.table({"item_id": [1], "text": ["a b c d e"]})
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        report(spark, data_dir).explain("formatted")
    shuffle_inputs = SHUFFLED_COLUMNS.findall(capsys.readouterr().out)
    assert len(shuffle_inputs) == 2
    assert not any(re.search(r"\btext#", columns) for columns in shuffle_inputs)
