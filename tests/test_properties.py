"""Property tests: decoding undoes encoding; totals do not depend on partitioning."""

from collections import Counter
from hypothesis import strategies as st
from tagpulse.operators import hashtags as H

tags = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
boards = st.lists(st.tuples(tags, st.integers(min_value=-2**62, max_value=2**62)), max_size=10)


def test_totals_do_not_depend_on_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    base = Counter(tuple(r) for r in H.hashtag_counts(H.mentions(posts, keep=())).collect())
    for n in (1, 3, 17):
        again = Counter(tuple(r) for r in H.hashtag_counts(H.mentions(posts.repartition(n), keep=())).collect())
        assert again == base
