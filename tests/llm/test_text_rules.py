"""Quality counts, benchmark leaks and personal data against plain Python."""

import hashlib
import random
import re
from collections import Counter

from saleskiln.llm.decontamination import find_leaks
from saleskiln.llm.pii import KINDS, find_personal_data, redact
from saleskiln.llm.quality import judge
from tests.llm.helpers import docs_of, rows_of, with_clashes, words


def measured(text):
    w = words(text)
    windows = Counter(tuple(w[i: i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i: i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(w), sum(map(len, w)), sum((text or "").count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), len(w) < 50 or 2 * len(repeated) > len(w))


def test_quality_counts(spark):
    pick = random.Random(1)
    rows = [(i, "".join(pick.choices(["a ", "b ", "cé ", "\n", " ", "#", "\t", "a b c\n", "\x1c"], k=pick.randint(0, 200))))
            for i in range(300)] + [(None, None), (1, ""), (5, "a a a a"), (6, "w " * 4000)]
    got = judge(with_clashes(docs_of(spark, rows), "row", "lines", "host"))
    assert rows_of(got.select(got.columns[:7])) == Counter((i, *measured(t)) for i, t in rows)
    assert judge(docs_of(spark, rows).limit(0)).count() == 0


def test_boilerplate_documents_are_rejected(spark):
    pick = random.Random(2)
    fresh = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(60))
    footer = fresh()
    rows = [(i, f"{fresh()}\n{fresh()}\n{footer}") for i in range(30)] + [(100, f"{fresh()[:80]}\n{footer}")]
    copied = fresh()
    rows += [(200 + i, copied) for i in range(40)]      # copies are one document, not boilerplate
    kept = {r["doc_id"]: r["kept"] for r in judge(docs_of(spark, rows)).collect()}
    assert [i for i, k in kept.items() if not k] == [100]


def test_boilerplate_lines_are_removed_at_any_size(spark):
    pick = random.Random(5)

    def fresh(n):
        return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))

    footer, note = fresh(24), fresh(300)
    rows = [(i, fresh(60)) for i in range(2000)] + [(3000 + i, f"{fresh(60)}\n\n{footer}\n{note}") for i in range(11)]
    rows += [(4000, short := fresh(36) + "\n" + footer), (4001, None)]
    got = {r["doc_id"]: r for r in judge(docs_of(spark, rows)).collect()}
    for i, text in rows[2000:2011]:         # in 11 of 2,013 documents; most of the text goes, enough remains
        assert got[i]["kept"] and got[i]["clean_text"] == text.split("\n")[0] + "\n"
        assert got[i]["boilerplate_chars"] == len(footer) + len(note)
    assert not got[4000]["base_failed"] and not got[4000]["kept"] and got[4000]["clean_text"] == short.split("\n")[0]
    assert got[0]["clean_text"] == rows[0][1] and got[4001]["clean_text"] is None


def test_boilerplate_does_not_depend_on_the_size_of_a_source(spark):
    rows = [(i, f"text {i}") for i in range(2000)] + [(3000 + i, f"text {i + 3000}\nfooter") for i in range(11)]
    got = judge(docs_of(spark, rows)).where("boilerplate_chars = 6").count()
    assert got == 11


def test_leaks(spark):
    pick = random.Random(3)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    items = [fresh(n) for n in (3, 5, 15, 30, 57)]
    near = list(items[4])
    near[30] = "changed"
    far = list(items[3])
    far[::6] = fresh(5)
    rows = [(1, " ".join(fresh(40) + items[2] + fresh(9) + items[3])), (2, " ".join(items[4]).upper()),
            (3, " ".join(fresh(5) + near + fresh(5))), (4, " ".join(fresh(20) + far)), (5, " ".join(items[0])),
            (6, " ".join(items[1] + fresh(3))), (7, None), (8, ""), (2, " ".join(items[4])), (9, " ".join(fresh(500)))]
    benchmark = spark.createDataFrame([*((k, " ".join(t), 1) for k, t in enumerate(items)), (9, None, 1), (10, "", 1)],
                                      "item_id long, text string, row int")
    got = find_leaks(with_clashes(docs_of(spark, rows), "item_id", "row", "length"), benchmark)
    found = Counter((r["doc_id"], r["item_id"], r["first_word"]) for r in got.collect())
    assert found == Counter([(1, 2, 40), (1, 3, 64), (2, 4, 0), (2, 4, 0), (3, 4, 5), (5, 0, 0), (6, 1, 0)])
    assert find_leaks(docs_of(spark, rows), benchmark.limit(0)).count() == 0
    assert find_leaks(docs_of(spark, rows).limit(0), benchmark).count() == 0


# The definitions of the four checked kinds, searched for without look-behinds
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(
            sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark):
    # made-up addresses and numbers, and a made-up token
    parts = ["a", "@", ".", "b-", "com", "+1", "1", "23", " ", "-", "(0", ") ", "256", "4111 1111 1111 1111", "10.0.0.1",
             "é", "%", "x@y.z", "\n", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "+49 171 123456"]
    pick = random.Random(6)
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(0, 25)))) for i in range(600)] + [(None, None), (1, ""), (1, "x@y.z")]
    docs = with_clashes(docs_of(spark, rows), "row", "key", "spans", "kind")
    got = find_personal_data(docs).collect()
    want = Counter()
    for i, text in rows:
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items())
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        want[(i, *(sum(s[3] == k for s in spans) for k in PLAIN), hashlib.sha256(joined.encode()).hexdigest())] += 1
    assert Counter(tuple(r)[:6] for r in got) == want
    assert any("secret" in r["spans"] for r in got)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_redaction_replaces_exactly_the_spans(spark):
    text = 'Ask é.a@b.example at 10.0.0.1, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" or 0000.'
    rows = [(1, text), (2, "nothing here"), (3, None), (1, text), (4, "x@y.z"), (5, "")]
    clean = redact(docs_of(spark, rows))
    assert clean.columns == docs_of(spark, rows).columns
    got = Counter((r["doc_id"], r["text"]) for r in clean.collect())
    covered = 'Ask é[EMAIL] at [IP], token = "[SECRET]" or 0000.'
    assert got == Counter([(1, covered), (1, covered), (2, "nothing here"), (3, None), (4, "[EMAIL]"), (5, "")])
    assert {"secret", "account"} < set(KINDS)


def test_short_secrets_and_whole_accounts_are_redacted(spark):
    # made-up passwords, and account numbers from public examples
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "FR1420041010050500013M02606", "NL91ABNA0417164300"]
    rows = [(i, f'IBAN: {accounts[i % 4]} and password = "Tr0ub{i}dor&3" end') for i in range(200)]
    got = {r["text"] for r in redact(docs_of(spark, rows)).collect()}
    assert got == {'IBAN: [ACCOUNT] and password = "[SECRET]" end'}


def test_ordinary_assignments_stay(spark):
    # made-up passwords and keys beside ordinary names and values
    plain = ["monkey = chapter7", "author: Smith2020", "AUTHOR: Smith2020", "token: 4096", "tokens = 12a3b4c5", "keyboard: qwerty105"]
    secret = ['password = "Tr0ub{}dor&3"', "api_key: a81f{}c93be07d", "accessToken = 'x9k2{}m4q8z1'", "SECRET_KEY=7h3k{}e9s0me"]
    rows = [(i, secret[i % 4].format(i)) for i in range(200)] + [(1000 + i, text) for i, text in enumerate(plain)]
    got = {r["doc_id"]: r["text"] for r in redact(docs_of(spark, rows)).collect()}
    assert [got[1000 + i] for i in range(len(plain))] == plain
    assert all("[SECRET]" in got[i] for i in range(200))
