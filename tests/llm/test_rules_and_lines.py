"""Line windows, quality rules, personal data, URLs, the rule ensemble and tool calls on small tables."""

import json
import random
import re

import pytest

from emberlens.llm import line_frequency, line_windows, personal_data, quality_rules, tool_calls, url_filter


def test_later_windows_are_removed(documents):
    rows = [(1, "a\nb\nc\nd\nx"), (2, "new\n b\nc \nd\nend"), (3, "a\nb\nx"), (4, "r\n" * 7 + "end"), (5, "\n\n\n\n"), (None, "b\nc\nd"), (6, None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_windows.remove_repeated_windows(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new\nend", 3), 3: ("a\nb\nx", 0), 4: ("r\nr\nr\nend", 4), 5: ("\n\n\n\n", 0), None: ("", 3), 6: (None, 0)}


def test_copies_of_short_texts_are_removed(documents):
    rows = [(1, "a"), (2, " a "), (3, "a\nb"), (4, "a\nb "), (5, "b"), (6, " \n"), (7, " \n"), (8, "a\nb\nc"), (9, ""), (None, "b"), (1, "a")]
    got = sorted((r.doc_id or 99, r.text, r.n_removed) for r in line_windows.remove_repeated_windows(documents(rows)).collect())
    assert got == [(1, "a", 0), (1, "a", 0), (2, "", 1), (3, "a\nb", 0), (4, "", 2), (5, "b", 0), (6, " \n", 0), (7, " \n", 0), (8, "a\nb\nc", 0), (9, "", 0), (99, "", 1)]


def test_line_windows_take_odd_texts(documents, odd_documents):
    assert line_windows.remove_repeated_windows(odd_documents).count() == odd_documents.count()
    assert line_windows.remove_repeated_windows(documents([])).count() == 0


def statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_a_plain_count(documents, odd_documents):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "#", "é\t", " \x0b", "d"]) for _ in range(draw.randrange(60))) for _ in range(60)]
    docs = documents(list(enumerate(texts))).union(odd_documents)
    for r in line_frequency.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(r.text)


def test_frequent_lines_of_a_host_are_removed(documents):
    own = lambda i: " ".join(f"w{'abcdefghij'[i]}{chr(97 + k % 26)}{k // 26 * 'z'}" for k in range(60))
    rows = [(i, f"Cookies {i}\n{own(i)}") for i in range(6)] + [(6, own(0) + "\nCookies"), (7, "short")]
    boilerplate = "\n".join(own(k) for k in (7, 8, 9))
    rows += [(i, boilerplate + f"\n{i}{i}x") for i in range(10, 16)]
    docs = documents(rows)
    judged = {r.doc_id: r for r in line_frequency.judge_documents(docs, max_documents=4).collect()}
    assert judged[0].cleaned == rows[0][1], "the first document of a line keeps it"
    assert judged[3].cleaned == own(3) and judged[3].kept
    assert judged[10].kept and not judged[11].kept and judged[11].remaining < 0.1
    assert judged[7].base_failed and not judged[7].kept
    kept = line_frequency.apply_quality_rules(docs, max_documents=4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 10]
    other = documents(rows[:3]).union(documents(rows[3:6], source=None))
    assert all("Cookies" in r.cleaned for r in line_frequency.judge_documents(other, max_documents=4).collect()), "limits hold for each host"


def test_verdicts_hold_when_the_corpus_grows(documents):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    own = lambda i, n: " ".join(f"{name(i)}-{name(k)}" for k in range(n))
    notice = " ".join(f"notice-{name(k)}" for k in range(60))

    def text(i):
        if i % 10 < 3:
            return f"{notice}\n{own(i, 3)}"
        return ("To be continued\n" if i % 25 == 4 else "Cookies\n" if i % 10 < 6 else "") + own(i, 60)

    small, large = ({r.doc_id: (r.kept, r.cleaned) for r in line_frequency.judge_documents(documents([(i, text(i)) for i in range(n)])).where("doc_id < 40").collect()} for n in (40, 400))
    assert small == large
    assert [i for i in small if not small[i][0]] and all(small[i][0] == (i == 0 or i % 10 > 2) for i in small)
    assert small[5][1] == own(5, 60) and small[29][1] == text(29), "a notice of many texts goes, a line of few stays"


def test_quality_rules_take_odd_texts(odd_documents, documents):
    assert line_frequency.judge_documents(odd_documents, max_documents=1).count() == odd_documents.count()
    assert line_frequency.apply_quality_rules(documents([])).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_match_plain_expressions():
    """Random strings of the signs that the patterns are about; none is anyone's data."""
    draw, sizes = random.Random(2), {"card": (14, 19), "phone": (10, 15)}
    for _ in range(4000):
        text = "".join(draw.choices(["@", ".", "-", " ", "+", "a", "b@c.d", "1", "25", "300", "4111111111111111", "0", "é"], k=draw.randrange(30)))
        want = set()
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind in sizes and not sizes[kind][0] <= len(digits) <= sizes[kind][1]:
                    continue
                if kind == "card" and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10:
                    continue
                want.add((kind, m.start(), m.end()))
        assert set(personal_data.pattern_spans(text)) == want, text


def test_the_field_finds_repeated_numbers_in_other_forms(spark, documents, odd_documents):
    """The numbers are made up for this test."""
    draw = random.Random(3)
    number = lambda: f"{draw.randrange(200, 999)}-{draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
    rows = [(i, f"call +1-{number()} or write to m{i}@mail.example.com before 12 May, room {i}") for i in range(200)]
    rows += [(500 + i, f"call +1-{(n := number())} today. Or the same line: +1-{n} again") for i in range(100)]
    docs = documents(rows)
    field = personal_data.fit_field(docs)
    text = "call +1-212-555-0187 now, later 212-555-0187 will do, or 313-444-0999"
    row = personal_data.find_personal_data(documents([(1, text)]), field).first()
    assert [(s.kind, text[s.start : s.stop]) for s in row.base] == [("phone", "+1-212-555-0187")]
    assert [(s.kind, text[s.start : s.stop]) for s in row.spans] == [("phone", "+1-212-555-0187"), ("phone", "212-555-0187"), ("phone", "313-444-0999")]
    assert personal_data.find_personal_data(odd_documents, field).count() == odd_documents.count()
    assert personal_data.fit_field(documents([(1, "no digits")])) is None
    assert personal_data.find_personal_data(docs, None).count() == len(rows)


def test_the_field_finds_numbers_that_run_into_others(documents):
    """The pattern takes a number and an address after it for one that is too long. All are made up for this test."""
    draw = random.Random(8)
    rows, hidden = [], {}
    for i in range(600):
        number = f"+1 ({draw.randrange(200, 999)}) {draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
        if i % 10 == 0:
            hidden[i] = number
        rows.append((i, f"In {draw.randrange(1950, 2030)} order {draw.randrange(10**6)} came, see page {i}. Phone {number} {'192.168.101.117' if i in hidden else 'or'} room {draw.randrange(400)}"))
    docs = documents(rows)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    text = lambda i, kind: [rows[i][1][s.start : s.stop] for s in found[i].spans if s.kind == kind]
    assert not any(s.kind == "phone" for i in hidden for s in found[i].base)
    caught = sum(text(i, "phone") == [number] for i, number in hidden.items())
    wrong = sum(len(found[i].spans) > len(found[i].base) for i in found if i not in hidden)
    assert caught >= 0.9 * len(hidden) and wrong == 0, (caught, wrong)


def test_urls(spark):
    urls = ["http://Ads.Casino-Win.example/x?y#z", "https://a.Example.net/en/1", "http://net/a", "http://a.net?x", "x.example.com/de/", None, "http://b://c.example.com/de/", "http://my.museum.example/en/5"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, Host string")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).collect()}
    assert got[0] == ("ads.casino-win.example", "/x", None, "block")
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("net", "/a", "net/", "block")
    assert got[3][:3] == ("a.net", "", None), "an empty path begins with no rule's path"
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][:3] == ("b:", "//c.example.com/de/", None)
    assert got[7] == ("my.museum.example", "/en/5", None, "allow")


def test_urls_that_were_not_learned(spark):
    hosts = {"block": ["casino-win", "free-bets", "cheap-pills", "ads-track", "spam-farm", "adult-x", "slots-king", "viagra-store"], "allow": ["town-hall", "chess-club", "orchard", "gazette", "dentist"]}
    paths = {"block": ["/casino/poker-bets", "/cheap/viagra-pills", "/slots/jackpot.html"], "allow": ["/en/4711", "/garden/roses.html", "/staff/list"]}
    assert not {h for group in hosts.values() for h in group} & {*url_filter.UNWANTED, *url_filter.WANTED}
    assert not {p for group in paths.values() for p in group} & {*url_filter.UNWANTED_PATHS, *url_filter.WANTED_PATHS}
    rows = [(f"http://{h}.example.com/en/77", v) for v in hosts for h in hosts[v]] + [(f"http://town-hall.example.com{p}", v) for v in paths for p in paths[v]]
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, want string"), model, rules=()).collect()
    assert [(r.url, round(r.score, 2)) for r in judged if r.verdict != r.want] == []


def test_rules_learn_from_labels(spark, documents, odd_documents):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("#$" if i % 3 == 0 else "") for _ in range(80))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model = quality_rules.fit_rules(documents(rows), labels)
    scored = quality_rules.score_quality(documents(rows[200:]), model).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)
    assert all(0 <= r.score <= 1 for r in quality_rules.score_quality(odd_documents, model).collect())
    none = quality_rules.fit_rules(documents(rows), labels.limit(0))
    assert quality_rules.score_quality(documents(rows[:1]), none).first().score == pytest.approx(0.5)


def test_calls_are_ordered_checked_and_linked(spark):
    """The conversation is made up for this test."""
    schema = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"enum": [1, 2]}}, "additionalProperties": False}}
    call = lambda i, **arguments: {"id": i, "name": "add", "arguments": arguments}
    later = json.dumps([call("2", a={"$result": "1"}), call("1", b=2, a=1), call("3", b=9, c=0)])
    circle = json.dumps([call("5", a={"$result": "6"}), call("6", a={"$result": "5"})])
    rows = [
        ("x", 0, "user", "hi", None, None),
        ("x", 1, "assistant", None, later, None),
        ("x", 2, "tool", "two", None, "2"),
        ("x", 3, "tool", "one", None, "1"),
        ("x", 4, "tool", "lost", None, "9"),
        ("y", 1, "assistant", "", circle, None),
        ("y", 2, "assistant", "", "[{", None),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, tool_calls string, tool_call_id string")
    got = tool_calls.format_conversations(messages, schema).orderBy("conv_id", "turn", "step", "sent").collect()
    x = [(json.loads(r.json), r.problems) for r in got if r.conv_id == "x"]
    assert [j.get("id", j["role"]) for j, _ in x] == ["user", "assistant", "1", "1", "3", "2", "2", "9"]
    assert x[2][0]["arguments"] == '{"a":1,"b":2}'
    assert x[4][1] == ["arguments.a is missing", "arguments.c is unknown", "arguments.b has another value", "unanswered"]
    assert x[7][1] == ["no call"]
    assert [r.problems for r in got if r.conv_id == "y" and r.step] == [["circular", "unanswered"], ["circular", "unanswered"], ["unreadable", "unanswered"]]
    assert sum(r.conv_id is None for r in got) == 1
