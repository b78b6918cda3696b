"""Evaluation samples from chats: reference SQL, and odd turns."""

from __future__ import annotations

import pytest

from opsdecide.operators import answers
from opsdecide.plans import chat, chat_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_rows(chat.chat_to_samples(spark, data_dir)),
                duck_rows(duck_views(data_dir), chat_sql.CHAT_TO_SAMPLES_SQL))


def test_first_answer_before_the_next_question(spark):
    # Chat turns made up for this test.
    turns = [(1, 1, "assistant", "hello"), (1, 2, "user", "how many?"), (1, 4, "assistant", "ten"),
             (1, 5, "assistant", "or eleven"), (1, 7, "user", None), (1, 7, "assistant", "same turn"),
             (1, 9, "user", "and now?"), (1, 12, "assistant", None), (1, 13, "assistant", "late"),
             (1, None, "user", "no turn"), (1, 3, "system", "ignored"), (1, 2, "user", "how many?")]
    found = answers.chat_to_samples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r["sample_id"], r["query"], r["response_text"]) for r in found.collect()) == [
        ("1_turn_1", "how many?", "ten"), ("1_turn_2", "", None), ("1_turn_3", "and now?", None)]
