"""Linking customers that are one person."""

from pyspark.sql import functions as F

from tablesmith.operators.components import links_by_shared_key
from tablesmith.plans.customers import link_customers

SCHEMA = "customer_id long, email string, first_name string, last_name string, phone string"


def test_links_by_email_and_by_name_and_phone(spark):
    # Made-up persons.
    rows = [(5, " Ann@x.org", "Ann", "Lee", "1-2"), (3, "ann@X.org ", None, "Lee", "12"), (9, None, "ann ", "LEE", "(12)"),
            (4, "", "Bo", "Lee", "12"), (6, " ", "Bo", "Lee", "12"), (7, None, "Bo", "Lee", "none"), (8, None, "Bo", "Lee", None),
            (None, "ann@x.org", "Bo", "Lee", "12"), (1, "solo@x.org", None, None, None), (1, "other@x.org", None, None, None),
            (2, "other@x.org", None, None, None), (5, " Ann@x.org", "Ann", "Lee", "1-2")]
    found = {r.customer_id: r.person_id for r in link_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 4: 4, 6: 4, 7: 7, 8: 8, 1: 1, 2: 1}


def test_no_customers(spark):
    assert link_customers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_key_of_very_many_customers_fills_no_single_task(spark):
    rows = spark.range(4000).select("id", F.lit("shared").alias("key"))
    links = links_by_shared_key(rows, "id", "key").checkpoint()
    sizes = [n for (n,) in links.groupBy("b").count().select("count").collect()]
    assert max(sizes) < 4000 / 8 * 1.5 and links.count() < 4000 + 8
    assert links.where("a = 0").count() == 0 and links.select("b").distinct().count() == len(sizes)
