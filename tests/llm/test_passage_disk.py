"""Test that passage removal limits the number of shuffles on disk at a time. All texts are synthetic."""

from fleetpulse.llm.passages import remove_repeated_passages
from tests.comparison import get_live_shuffle_ids
from tests.llm.corpus import generate_text, make_documents_df


def test_shuffles_of_completed_steps_are_cleaned_up(spark, shuffles_at_checkpoints):
    initial_shuffle_ids = get_live_shuffle_ids(spark)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(
            spark, [generate_text(0, 60), generate_text(0, 60), generate_text(1, 60)]
        )
    )
    assert (
        max(
            len(live_shuffle_ids - initial_shuffle_ids)
            for live_shuffle_ids in shuffles_at_checkpoints
        )
        <= 10
    )
    assert [
        row.removed_words for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [0, 60, 0]
