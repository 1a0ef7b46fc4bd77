"""Line parsing, field splitting and line filters on rows built here."""

from thermocline.plans import readings as R
from tests.helpers import write_lines, write_sensor_sample

# made-up raw lines covering the valid and invalid shapes
ODD_LINES = [
    "a,1,2.0,extra",                 # extra field ignored
    "a,1",                           # two fields
    "a,x,2.0",                       # non-integer time
    "",                              # empty line
    "id,timestamp,temperature",      # header
    " sensor_1 , 12 ,21.4\r",        # padded numbers, id kept as is
    "s,+5,-0.5",                     # signed
    "s,5,NaN",
    "s,5,Infinity",
    "s,5,-Infinity",
    "s,5,+Infinity",                 # not one of the three words
    "s,1.7724E9,3.0",                # exponent time
    "s,9223372036854775808,1.0",     # does not fit BIGINT
    "s,-9223372036854775808,1.0",    # fits
    "s,7,2.140E+01",
    "s,7,21,5",                      # comma decimal: third field is 21
    "s,7,n/a",
    "s,7,5.",
    "s,7,.5",
    "s,7,.",
    ",7,1.0",                        # empty id
    "s,7,1.0,",                      # trailing empty field
]


def test_parse_and_reject_partition_the_lines(spark, tmp_path):
    base = write_lines(tmp_path, ODD_LINES)
    valid = {r.line_seq: (r.id, r.timestamp, r.temperature)
             for r in R.parse_readings(spark, base).collect()}
    rejected = {r.line_seq: r.value for r in R.reading_line_rejects(spark, base).collect()}
    assert set(valid).isdisjoint(rejected)
    assert set(valid) | set(rejected) == set(range(1, len(ODD_LINES) + 1))
    by_line = {ODD_LINES[i - 1]: v for i, v in valid.items()}
    assert by_line["a,1,2.0,extra"] == ("a", 1, 2.0)
    assert by_line[" sensor_1 , 12 ,21.4\r"] == (" sensor_1 ", 12, 21.4)
    assert by_line["s,+5,-0.5"] == ("s", 5, -0.5)
    assert by_line["s,5,Infinity"][2] == float("inf")
    assert by_line["s,5,-Infinity"][2] == float("-inf")
    assert by_line["s,5,NaN"][2] != by_line["s,5,NaN"][2]
    assert by_line["s,-9223372036854775808,1.0"][1] == -9223372036854775808
    assert by_line["s,7,2.140E+01"][2] == 21.4
    assert by_line["s,7,21,5"][2] == 21.0
    assert by_line["s,7,5."][2] == 5.0 and by_line["s,7,.5"][2] == 0.5
    assert by_line[",7,1.0"][0] == ""
    assert "s,7,1.0," in by_line
    for bad in ["a,1", "a,x,2.0", "", "id,timestamp,temperature", "s,5,+Infinity",
                "s,1.7724E9,3.0", "s,9223372036854775808,1.0", "s,7,n/a", "s,7,."]:
        assert bad in rejected.values(), bad


def test_validation_report_counts_per_source(spark, tmp_path):
    base = write_lines(tmp_path, ["a,1,1.0", "bad", "a,2,2.0", "", "a,3,3.0"])
    (row,) = R.reading_file_validation_report(spark, base).collect()
    assert (row.lines, row.valid, row.invalid, row.first_bad_line) == (5, 3, 2, 2)


def test_line_fields_drop_trailing_empty_fields(spark, tmp_path):
    base = write_lines(tmp_path, ["a,,b,,", ",a", ",,", "", "x\r,"])
    rows = R.line_fields_job(spark, base).collect()
    got = {}
    for r in rows:
        got.setdefault(r.line_seq, []).append((r.pos, r.field))
    assert [f for _, f in sorted(got[1])] == ["a", "", "b"]
    assert [f for _, f in sorted(got[2])] == ["", "a"]
    assert 3 not in got
    assert [f for _, f in sorted(got[4])] == [""]
    assert [f for _, f in sorted(got[5])] == ["x\r"]


def test_sample_line_lengths_fields_and_filter(spark, tmp_path):
    base = write_sensor_sample(tmp_path)
    assert sorted(r.length for r in R.line_lengths_job(spark, base).collect()) == [21] * 2 + [22] * 10
    assert R.line_fields_job(spark, base).count() == 36
    kept = R.lines_without_sensor(spark, base, "kiln_a").collect()
    assert sorted(r.value.split(",")[0] for r in kept) == ["kiln_b"] * 3 + ["vent_3"] * 4


def test_exclusion_is_exact(spark, tmp_path):
    base = write_lines(tmp_path, ["sensor_1,1,1.0", "sensor_1", "sensor_10,1,1.0",
                                  "Sensor_1,1,1.0", " sensor_1,1,1.0", "sensor_1​,1,1.0"])
    kept = {r.line_seq for r in R.lines_without_sensor(spark, base).collect()}
    assert kept == {3, 4, 5, 6}
