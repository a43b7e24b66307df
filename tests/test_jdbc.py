"""Partitioned reads from an embedded, in-process Derby database (no server, no port)."""

import uuid

from compare import assert_same
from conftest import data_dir
from regsync.sources.jdbc import read_table_jdbc
from regsync.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_reads_every_row_in_id_ranges(spark):
    url = f"jdbc:derby:memory:reg{uuid.uuid4().hex[:8]};create=true"
    visits = read_table(spark, data_dir("sf0.001"), "cohort_members")
    visits.write.jdbc(url, "COHORT_MEMBERS", properties=DRIVER)
    back = read_table_jdbc(spark, url, "COHORT_MEMBERS", '"subjectid"', 4, DRIVER, "cohort_members")
    assert back.rdd.getNumPartitions() == 4
    assert_same(back.collect(), visits.collect(), "jdbc")
