import random
import re

from exam_analytics.llm.personal_data import (find_personal_data, has_check_digit, personal_spans,
                                              redact_personal_data, redacted)

from .corpus import documents, odd_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in text.split("."))
            or kind == "card" and 14 <= len(digits) <= 19 and has_check_digit(digits)
            or kind == "phone" and 10 <= len(digits) <= 15)


def expected(text):
    found = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def base(text):
    return [s for s in personal_spans(text) if s[0] in PATTERNS]


def test_base_kinds_equal_their_patterns():
    """Random strings of the characters that matter, all made up."""
    rng = random.Random(11)
    for alphabet in ("a@.b-1", "+1 2().-3", "0123456789 -", "1.2.5.0", "a@.+1 (2)%-\né",
                     "@@..aa", "12 45.-+"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            assert base(text) == expected(text), text
    for _ in range(3000):
        number = "".join(rng.choice(["1", "4", "7", "0", "5", " ", "-", "11"]) for _ in range(17))
        assert base(f"x {number}, y") == expected(f"x {number}, y"), number


def test_more_kinds(spark):
    # The addresses and the value after "token" are made up for this test.
    text = 'See https://example.com/a?b=1). The token = "a1b2c3d4e5" and IBAN DE02120300000000202051.'
    assert [text[a:b] for _, a, b in personal_spans(text)] == [
        "https://example.com/a?b=1", "a1b2c3d4e5", "DE02120300000000202051"]


def test_redaction_keeps_rows_and_columns(spark):
    # Made-up contact data.
    rows = [(1, "mail ann@example.com or +1 202 555 0143 now"), (2, "nothing here")] + odd_rows()
    docs = documents(spark, rows).selectExpr("*", "length(text) as n_chars", "'x' as spans")
    got = redact_personal_data(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in got.collect()}
    assert texts[1] == ("mail [EMAIL] or [PHONE] now", 27)
    assert texts[2] == ("nothing here", 12) and texts[901] == (None, None)
    assert got.count() == len(rows) == find_personal_data(docs).count()
    assert find_personal_data(docs.limit(0)).count() == 0


def test_cards_beside_other_digits():
    # Well-known sample numbers, no real cards.
    visa, amex = "4111 1111 1111 1111", "3782-822463-10005"
    assert redacted(f"x {visa} {amex}, y") == "x [JOINED_CARD] [JOINED_CARD], y"
    assert redacted("4111111111111111 5500000000000004") == "[JOINED_CARD] [JOINED_CARD]"
    assert redacted(f"17 {visa} 2024") == "17 [JOINED_CARD] 2024"
    assert redacted(visa) == "[CARD]" and redacted("4111 1111 1111 1112 5") == "4111 1111 1111 1112 5"


def test_printed_account_numbers_and_secrets():
    # Published sample numbers and made-up secrets.
    for text, expected in {
        "Account No. 12345678.": "Account No. [ACCOUNT].",
        "my account number is 12345678": "my account number is [ACCOUNT]",
        "password is hunter2x9, ok": "password is [ACCOUNT], ok",
        "pay DE02 1203 0000 0000 2020 51 now": "pay [IBAN] now",
        "IBAN: GB29 NWBK 6016 1331 9268 19": "IBAN: [IBAN]",
        "AT61 1904 3002 3457 3201 BIC": "[IBAN] BIC",
        "FR1420041010050500013M02606": "[IBAN]",
        "the account is island2000 wide": "the account is [ACCOUNT] wide",
        "DE03120300000000202051 has a wrong check digit": None,
        "XDE02120300000000202051 is a longer code": None,
        "the account was closed in 2019": None,
    }.items():
        assert redacted(text) == (expected or text)
