"""Secret scans on made-up credentials, invented for these tests."""

import random
import re
import string
import time

import pyarrow as pa

from hotgrid.llm import secrets

HEX40 = "0123456789abcdef" * 2 + "01234567"
RANDOM = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=40))
TEXTS = [None, "", "password: hunter2", f'Api_Key = "{RANDOM}"', "token: secret: abcdefghijklmnop", "AKIA" + "A1" * 8, "AKIA123",
         f"é😀 {HEX40} tail", f"id 123e4567-e89b-12d3-a456-426614174000 key {RANDOM}", "internationalization" * 2,
         "word " * 50_000 + "secret=abcdefghijkl", f"token={HEX40} token={HEX40}", "ſecret=abcdefghijklmnop"]


def base_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_and_random_strings(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in secrets.secret_spans(docs, secrets.ranks_path()).collect()}
    for i, text in enumerate(TEXTS):
        want = base_spans(text or "")
        spans = [s for s in got[i].spans.split(",") if s]
        assert [s for s in spans if not s.startswith("random")] == [f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in want]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[1] == k for s in want) for k in range(3))
    assert [got[i].n_random for i in (3, 8, 9)] == [0, 1, 0]
    assert secrets.secret_spans(docs.limit(0), secrets.ranks_path()).count() == 0


def test_redaction_removes_secrets_only(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets.redact_secrets(docs, secrets.ranks_path()).collect()}
    assert got[0] is None and got[1] == "" and got[2] == TEXTS[2]
    assert got[7] == "é😀 [secret] tail"
    assert got[8] == "id 123e4567-e89b-12d3-a456-426614174000 key [secret]"
    assert got[11] == "[secret] [secret]"


def test_keys_behind_names_and_paths_are_found():
    encoding = secrets.rank_encoding(secrets.ranks_path())
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(300)]  # made up for this test
    keys = [k for k in keys if secrets.looks_random(k, encoding)]
    assert len(keys) > 290
    for before, after in (("client_authentication_credential=", ""), ("/account/reset-password/confirm/", "/continue"),
                          ("/commit/0123456789abcdef0123/authentication/", "")):
        for key in keys:
            spans = [s for s in secrets.find_secrets(f"see {before}{key}{after} now", encoding) if s[1] == 3]
            assert any(start <= 4 + len(before) and end >= 4 + len(before) + len(key) for start, _, end in spans)
    for plain in ("/articles/2024/05/12/international-conference-report", "/organisation/international/notifications/settings/123e4567-e89b-12d3-a456-426614174000/v1"):
        assert secrets.find_secrets(plain, encoding) == []


def test_time_grows_with_the_length_of_the_text():
    encoding = secrets.rank_encoding(secrets.ranks_path())
    text = "\n".join(f"{i:040x}  file{i}" for i in range(20_000))  # a made-up list of checksums

    def seconds(text):
        start = time.process_time()
        assert len(secrets.find_secrets(text, encoding)) == text.count("\n") + 1
        return time.process_time() - start

    assert seconds(text) < 4 * seconds(text[:text.index("\n", len(text) // 2)]) + 0.1


def test_masked_texts_leave_a_few_megabytes_at_a_time():
    class Table:
        """Hands out the function that a worker would run."""
        schema = None

        def mapInArrow(self, run, schema):
            return run

    texts = [f"password=made_up_for_this_test {'word ' * 20_000}"] * 100
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts)], ["doc_id", "text"])
    found = list(secrets.redact_secrets(Table(), secrets.ranks_path())(iter([batch])))
    assert max(sum(map(len, b.column("text").to_pylist())) for b in found) < 3 << 20
    assert [t for b in found for t in b.column("text").to_pylist()] == [f"[secret] {'word ' * 20_000}"] * 100
