"""Jobs that read envelope columns only, compared with DuckDB SQL over the same tables."""

import pytest

from frames import duck, normalise, spark_rows
from tidewater.plans import log_audit as L
from tidewater.plans import publish as P

CASES = [
    (L.header_parse, L.HEADER_PARSE_SQL),
    (L.topic_list, L.TOPIC_LIST_SQL),
    (L.subject_latest_version, L.SUBJECT_LATEST_VERSION_SQL),
    (L.schema_usage, L.SCHEMA_USAGE_SQL),
    (L.consumer_lag, L.CONSUMER_LAG_SQL),
    (L.key_message_counts, L.KEY_MESSAGE_COUNTS_SQL),
    (L.partition_offset_audit, L.PARTITION_OFFSET_AUDIT_SQL),
    (L.log_exact_duplicates, L.LOG_EXACT_DUPLICATES_SQL),
    (L.producer_retry_duplicates, L.PRODUCER_RETRY_DUPLICATES_SQL),
    (L.late_message_report, L.LATE_MESSAGE_REPORT_SQL),
    (L.message_size_stats, L.MESSAGE_SIZE_STATS_SQL),
    (L.schema_version_mix_by_day, L.SCHEMA_VERSION_MIX_BY_DAY_SQL),
    (L.topic_compaction, L.TOPIC_COMPACTION_SQL),
    (L.topic_replay, L.TOPIC_REPLAY_SQL),
    (L.key_partition_spread, L.KEY_PARTITION_SPREAD_SQL),
    (P.publish_input_check, P.PUBLISH_INPUT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    got = job(spark, sf_dir)
    columns, expected = duck(sf_dir, sql)
    assert list(got.columns) == columns
    assert spark_rows(got) == normalise(expected)
