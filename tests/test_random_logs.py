"""Random logs billed by Spark against a brute-force statement of the rules in plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callrate.operators.billing import bill_call_logs, itemised_statements

# The logs generated here are made up for the test and corrupted on purpose.
FIELD_CHARS = ["0", "1", "4", "5", "9", "+", "-", "a", " ", "٣", "０"]
FREE_CHARS = [":", ",", ".", ";", "\r", "x", "é", "中", "😀", "-", "0", "7"]


def brute_force(text, max_lines=100):
    """The billing rules written out directly, one log at a time."""
    if text is None:
        return ("NULL_LOG", None)
    trimmed = text.rstrip("\n")
    lines = [] if trimmed == "" else trimmed.split("\n")
    if text == "" or len(lines) > max_lines:
        return ("LOG_SIZE", None)
    if not lines:
        return ("NO_CALLS", None)
    short = [i + 1 for i, line in enumerate(lines) if len(line) < 20]
    if short:
        return ("SHORT_LINE", short[0])

    def field_ok(f):
        return f[0] in "0123456789+-" and f[1] in "0123456789"

    bad = [i + 1 for i, line in enumerate(lines) if not all(field_ok(line[a : a + 2]) for a in (0, 3, 6))]
    if bad:
        return ("BAD_DURATION", bad[0])
    totals = {}
    for line in lines:
        hh, mm, ss = int(line[0:2]), int(line[3:5]), int(line[6:8])
        if mm < 5:
            cents = (hh * 360 + mm * 60 + ss) * 3
        elif ss > 0:
            cents = (hh * 60 + mm + 1) * 150
        else:
            cents = (hh * 60 + mm) * 150
        totals[line[9:20]] = totals.get(line[9:20], 0) + cents
    waived = min(totals)
    return ("BILL", sum(c for phone, c in totals.items() if phone != waived))


field = st.text(alphabet=FIELD_CHARS, min_size=2, max_size=2)
good_field = st.sampled_from(["00", "01", "05", "59", "99", "+1", "-5", "+0"])
free = st.sampled_from(FREE_CHARS)
phone = st.one_of(
    st.sampled_from(["000-000-000", "400-234-090", "701-080-080", "800-100-100", "999-999-999"]),
    st.text(alphabet=FREE_CHARS + ["1", "2"], min_size=11, max_size=11),
)


@st.composite
def call_line(draw):
    fields = [draw(st.one_of(good_field, good_field, good_field, field)) for _ in range(3)]
    seps = [draw(free) for _ in range(3)]
    tail = draw(st.text(alphabet=FREE_CHARS, max_size=4))
    line = fields[0] + seps[0] + fields[1] + seps[1] + fields[2] + seps[2] + draw(phone) + tail
    return draw(st.one_of(st.just(line), st.just(line), st.just(line), st.just(line[: draw(st.integers(0, 19))])))


@st.composite
def log_text(draw):
    kind = draw(st.integers(0, 20))
    if kind == 0:
        return None
    if kind == 1:
        return ""
    if kind == 2:
        return "\n" * draw(st.integers(1, 3))
    lines = draw(st.lists(call_line(), min_size=1, max_size=8))
    if draw(st.booleans()):
        lines = lines + lines[:2]
    return "\n".join(lines) + "\n" * draw(st.integers(0, 2))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_text(), min_size=1, max_size=40))
def test_random_logs_match_brute_force(spark, texts):
    logs = spark.createDataFrame(list(enumerate(texts)), "log_id bigint, log_text string")
    result = bill_call_logs(logs, on_error="skip")
    got = {r.log_id: ("BILL", r.bill_cents) for r in result.bills.collect()}
    got.update({r.log_id: (r.error_code, r.line_no) for r in result.rejects.collect()})
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    statement_bills = {}
    for r in itemised_statements(logs).collect():
        statement_bills[r.log_id] = statement_bills.get(r.log_id, 0) + r.billed_cents
    assert statement_bills == {i: v[1] for i, v in got.items() if v[0] == "BILL"}
