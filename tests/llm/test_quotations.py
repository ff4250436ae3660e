from pyspark.sql import functions as F

from creditlens.llm.quotations import conversations_without_quotes

# Messages made up for the test.
MESSAGES = [
    (1, 0, "Shall we meet?\nOn Monday?"), (1, 1, "> Shall we meet?\n> On Monday?\nYes."),
    (1, 2, ">> Shall we  MEET?\n> Yes.\n\nAt nine."), (1, 3, "> On Monday?\nNo, I am away."),
    (1, 4, "> > Yes.\n> At nine.\nFine"), (1, 5, "> nobody wrote this\nHm"), (1, 6, None), (1, 7, ""),
    (2, 0, "> Yes.\nAnother thread"), (None, 1, "> Yes."), (2, None, "x"),
]


def test_replies_follow_quotes(spark):
    messages = spark.createDataFrame([(*m, 5) for m in MESSAGES], "conv_id long, turn long, text string, root int")
    rows = conversations_without_quotes(messages).collect()
    assert len(rows) == len(MESSAGES)
    got = {(r.row.conv_id, r.row.turn): (r.own, r.reply_to, r.root, r.depth) for r in rows}
    assert got[1, 0] == ("Shall we meet?\nOn Monday?", None, 0, 0)
    assert got[1, 1] == ("Yes.", 0, 0, 1)
    assert got[1, 2] == ("At nine.", 1, 0, 2)
    assert got[1, 3] == ("No, I am away.", 0, 0, 1)
    assert got[1, 4] == ("Fine", 2, 0, 3)
    assert got[1, 5] == ("Hm", None, 5, 0) and got[1, 6] == ("", None, 6, 0)
    assert got[2, 0] == ("Another thread", None, 0, 0) and got[None, 1][1] is None
    assert conversations_without_quotes(messages.where(F.lit(False))).count() == 0


def test_passages_lead_to_the_latest_message_that_wrote_them(spark):
    # Messages made up for the test; short replies are repeated.
    messages = [(1, 0, "Yes."), (1, 1, "Thanks."), (1, 2, "Yes.\nThanks.\nBye."), (1, 3, "> Yes.\n> Thanks.\n> Bye.\nWelcome"),
                (1, 4, "Thanks."), (1, 5, "> Yes.\n> Thanks.\nFine"), (1, 6, "> Thanks.\nThanks."), (1, 7, "> Bye.\n> new\nOh")]
    rows = conversations_without_quotes(spark.createDataFrame(messages, "conv_id long, turn long, text string")).collect()
    assert {r.row.turn: r.reply_to for r in rows} == {0: None, 1: None, 2: None, 3: 2, 4: None, 5: 2, 6: 4, 7: 2}
