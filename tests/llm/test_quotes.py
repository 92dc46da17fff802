"""Made-up mail threads are put in reply order again."""

from themescope.llm.quotes import parse_quotes, reply_conversations

SCHEMA = "message_id long, text string, position string, root long"


def quote(text):
    return "\n".join(">" + (line if line.startswith(">") else " " + line) for line in text.split("\n"))


def test_levels_and_introductions():
    text = "Yes.\n\nAnn wrote:\n> Shall we\n> go?\n>\n> Bob wrote:\n>> No.\n > > Never.\n\nBye"
    assert parse_quotes(text) == [(0, "Yes."), (1, "Shall we\ngo?"), (2, "No.\nNever."), (0, "Bye")]
    assert parse_quotes("") == parse_quotes(">\n> \n") == []


def test_threads(spark):
    first = "Does the train stop here?\nI wait."
    answer = "It does.\n\nAnn wrote:\n" + quote(first)
    again = "Thank you.\n\nBob wrote:\n" + quote(answer)
    deep = [("Start of a long thread", None)]
    for k in range(40):
        deep.append((f"Reply {k}\n\n" + quote(deep[-1][0].split("\n\n")[0]), None))
    texts = [first, answer, again, "Inline:\n> I wait.\nWhy?", "Unrelated", "> Unknown words\nHm", None, "", first, *(t for t, _ in deep)]
    texts.append(quote("It does.") + "\nGood.")
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.message_id: r for r in reply_conversations(rows).collect()}
    assert len(got) == len(texts)
    place = {i: (r.conversation_id, r.parent_id, r.position) for i, r in got.items()}
    assert [place[i] for i in range(3)] == [(0, None, 0), (0, 0, 1), (0, 1, 2)]
    assert place[3] == (3, None, 0)  # "I wait." alone is no passage of the first message
    assert all(place[i] == (i, None, 0) for i in (4, 5, 6, 7, 8))
    assert [place[9 + k] for k in range(1, 41)] == [(9, 8 + k, k) for k in range(1, 41)]
    assert place[50] == (0, 1, 2)
    assert got[2].text == "Thank you." and got[3].text == "Inline:\n\nWhy?" and got[6].text == ""


def test_frequent_passages_do_not_hide_the_author(spark):
    """Made-up messages: every quoted passage also occurs in an earlier message."""
    texts = ["Hello all\n\nRed", "Thanks\n\nBlue", "Hello all\n\nGreen\n\nThanks", "> Hello all\n\n> Thanks\n\nFine", "> Thanks\n\nSure"]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.message_id: r.parent_id for r in reply_conversations(rows).collect()}
    assert got == {0: None, 1: None, 2: None, 3: 2, 4: 1}


def test_deeper_quotes_tell_equal_turns_apart(spark):
    """Two made-up conversations that differ in their first turn only."""
    texts = []
    for first in ("About trains", "About boats"):
        turns = [first, "Yes", "Why?", "No idea"]
        for k in range(4):
            texts.append("\n\n".join([turns[k], *(">" * n + " " + turns[k - n] for n in range(1, k + 1))]))
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.message_id: (r.conversation_id, r.position) for r in reply_conversations(rows).collect()}
    assert got == {i: (i // 4 * 4, i % 4) for i in range(8)}


def test_no_messages(spark):
    assert reply_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
