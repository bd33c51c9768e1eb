"""Conversations rebuilt from quotes. All messages are made up."""

import datetime as dt

from matchday.llm.quotations import build_conversations, link_quotations

START = dt.datetime(2024, 1, 1)
MESSAGES = [
    (1, 0, "ann", "Shall we meet on  Monday?\n\nI can book a room."),
    (2, 1, "bob", "On Monday, Ann wrote:\n> shall we meet on Monday?\nYes, at nine."),
    (3, 2, "cat", ">> I can book a room.\n> Yes, at NINE.\nToo early."),
    (4, 3 * 1440, "dan", "> > Yes, at nine.\n> Too early.\n\nTen then.\n> nobody wrote this"),
    (5, 5, "eve", "Unrelated"),
    (6, 6, "eve", "> Ten then.\nQuoted before it was written"),
    (7, 7, "fay", "Same words\n> Same words"),
    (8, 8, "gus", None),
    (9, 9, "gus", ""),
    (5, 5, "eve", "Unrelated"),
    (None, 3, "hal", "> Unrelated\nno id"),
    (10, None, "hal", "> Unrelated\nno time"),
]


def table(spark, rows=MESSAGES):
    full = [(i, None if m is None else START + dt.timedelta(minutes=m), a, b, "x") for i, m, a, b in rows]
    return spark.createDataFrame(full, "message_id long, sent_at timestamp, author string, body string, depth string")


def test_replies_follow_what_they_quote(spark):
    rows = build_conversations(table(spark)).collect()
    assert len(rows) == len(MESSAGES)
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in rows}
    assert got == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 3, 3), 5: (5, None, 0), 6: (6, None, 0),
        7: (7, None, 0), 8: (8, None, 0), 9: (9, None, 0), 10: (10, None, 0), None: (None, None, 0),
    }
    assert [r.message_id for r in rows if r.conversation_id == 1] == [1, 2, 3, 4]
    assert {r.message_id: r.text for r in rows}[2] == "Yes, at nine."


def test_nested_levels_are_linked(spark):
    links = {(r.message_id, r.level, r.origin) for r in link_quotations(table(spark)).collect()}
    assert links == {(2, 1, 1), (3, 2, 1), (3, 1, 2), (4, 2, 2), (4, 1, 3), (4, 1, None), (6, 1, None), (7, 1, None)}


def test_long_conversations_and_empty_tables(spark):
    chain = [(i, i, "a", f"> line {i - 1}\nline {i}") for i in range(1, 50)]
    rows = build_conversations(table(spark, chain)).collect()
    assert [(r.message_id, r.depth, r.conversation_id) for r in rows] == [(i, i - 1, 1) for i in range(1, 50)]
    assert build_conversations(table(spark).limit(0)).count() == 0


def test_answers_stay_with_the_message_that_wrote_most_of_the_quote(spark):
    rows = [
        (1, 1, "ann", "Can you send the plan?\n\nThanks,\n\nAnn"),
        (2, 2, "bob", "Where is the key?\n\nThanks,"),
        (3, 3, "cat", "> Can you send the plan?\n>\n> Thanks,\nHere it is."),
        (4, 4, "dan", "Can you send the plan?\n\nDan"),
        (5, 5, "ann", "Other news\n\nThanks,\n\nAnn"),
        (6, 6, "eve", "> Can you send the plan?\n>\n> Thanks,\n>\n> Ann\nI have none."),
    ]
    got = {r.message_id: r.parent_id for r in build_conversations(table(spark, rows)).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 1}


def test_repeating_a_quote_does_not_hide_its_origin(spark):
    rows = [(1, 1, "ann", "Same words"), (2, 1, "bob", "Same words\n> Same words"), (3, 2, "cat", "> Same words\nSame words")]
    assert {r.message_id: r.parent_id for r in build_conversations(table(spark, rows)).collect()} == {1: None, 2: 1, 3: 2}
    assert {(r.message_id, r.origin) for r in link_quotations(table(spark, rows)).collect()} == {(2, 1), (3, 2)}


def test_mutual_quotes_at_one_instant_end(spark):
    rows = [(1, 1, "ann", "Thanks\n> Thanks"), (2, 1, "bob", "Thanks\n> Thanks"), (3, 1, "cat", "> Thanks")]
    assert {r.message_id: r.parent_id for r in build_conversations(table(spark, rows)).collect()} == {1: None, 2: 1, 3: 2}


def test_an_id_with_two_times_counts_from_the_earlier(spark):
    rows = [(1, 1, "ann", "First\n> Second"), (2, 2, "bob", "Second\n> First"), (1, 3, "ann", "First\n> Second")]
    got = [(r.message_id, r.parent_id) for r in build_conversations(table(spark, rows)).collect()]
    assert sorted(got, key=str) == [(1, None), (1, None), (2, 1)]
