from tests.helpers import get_physical_plan, collect_sorted_tuples
from tickwright.llm.sampling import sample_ids, uniform


def test_unstratified_sample_selects_lowest_uniform_values_without_cross_join(spark):
    df = spark.range(1000)
    sampled_df = sample_ids(df.union(df), 50)
    assert "NestedLoop" not in get_physical_plan(sampled_df)
    assert sorted(collect_sorted_tuples(sampled_df)) == sorted(
        collect_sorted_tuples(df.orderBy(uniform("id")).limit(50))
    )
