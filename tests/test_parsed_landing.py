"""Working from the parsed landing tables gives the same answers as the raw pages."""

from __future__ import annotations

from tests.conftest import data_dir, spark_rows
from vitrine.operators import pages as P
from vitrine.operators import records as R
from vitrine.plans.landing import parse_landing, parsed_landing, usable_records_from_parsed
from vitrine.sources.tables import read_table


def test_parse_once_matches_raw(spark, tmp_store):
    raw = read_table(spark, data_dir("odd"), "object_pages")
    counts = {r["table_name"]: r["rows_written"] for r in
              parse_landing(spark, raw, tmp_store).collect()}
    assert counts["page_verdicts"] == P.parse_page_envelopes(raw).count()
    verdicts, _ = parsed_landing(spark, tmp_store)
    assert (spark_rows(P.fetch_stop_report(verdicts))
            == spark_rows(P.fetch_stop_report(P.parse_page_envelopes(raw))))
    from_parsed = usable_records_from_parsed(spark, tmp_store).select(*R.RECORD_COLUMNS)
    assert spark_rows(from_parsed) == spark_rows(R.extract_page_records(raw))
    kept_parsed = R.first_record_per_fetch(usable_records_from_parsed(spark, tmp_store, False))
    assert spark_rows(kept_parsed) == spark_rows(R.first_record_per_fetch(R.usable_records(raw)))
