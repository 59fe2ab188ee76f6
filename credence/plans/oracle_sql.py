"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one complete query over the tables registered as views
under their names (``loan_applications``, ``holdout_pins``,
``new_applications``, ``model_scores``, ``intake_lines``). The tests run
them with DuckDB and compare the result with the Spark job, so every
statement here is written independently of the Spark code: plain SQL
with the same meaning.

Jobs whose result depends on a fitted model or on an approximate sketch
have no constant here; their tests check properties instead. Jobs that
return vectors are compared with ``ASSEMBLED_VECTORS`` after their
vectors are turned into arrays.
"""

from __future__ import annotations

# The categorical and numeric form fields, in schema order.
_CATEGORIES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area"]
_NUMERICS = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term"]
_INTEGERS = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
_REQUIRED = [
    "Loan_ID",
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
    "Property_Area",
]


def _u(seed: int, key: str = "Loan_ID") -> str:
    """u in [0, 1) from the first 8 hex digits of md5('<seed>:' || key)."""
    return f"(CAST('0x' || substr(md5('{seed}:' || {key}), 1, 8) AS BIGINT) / 4294967296.0)"


_LABEL = "CASE WHEN Loan_Status = 'Y' THEN 0 ELSE 1 END"

_PREPARED = f"""
prepared AS (
  SELECT DISTINCT Loan_ID, Gender, Married, Dependents, Education, Self_Employed,
         ApplicantIncome, CoapplicantIncome, LoanAmount, Loan_Amount_Term,
         CAST(Credit_History AS VARCHAR) AS Credit_History, Property_Area,
         {_LABEL} AS label
  FROM loan_applications
)"""


def _fill(col: str) -> str:
    return f"CASE WHEN p.{col} IS NULL AND h.column_name = '{col}' THEN h.marker ELSE p.{col} END AS {col}"


_SPLIT_ROWS = f"""{_PREPARED},
split_rows AS (
  SELECT p.Loan_ID, {_fill('Gender')}, {_fill('Married')}, {_fill('Dependents')},
         {_fill('Education')}, {_fill('Self_Employed')},
         p.ApplicantIncome, p.CoapplicantIncome, p.LoanAmount, p.Loan_Amount_Term,
         {_fill('Credit_History')}, {_fill('Property_Area')}, p.label,
         CASE WHEN h.Loan_ID IS NOT NULL THEN 'test'
              WHEN {_u(42, 'p.Loan_ID')} < 0.8 THEN 'train' ELSE 'test' END AS side
  FROM prepared p LEFT JOIN holdout_pins h ON p.Loan_ID = h.Loan_ID
)"""

_PINNED_ROWS = f"""
pinned_rows AS (
  SELECT a.Loan_ID,
         CASE WHEN a.Gender IS NULL AND p.column_name = 'Gender' THEN p.marker ELSE a.Gender END AS Gender,
         a.Married, a.Dependents, a.Education, a.Self_Employed,
         a.ApplicantIncome, a.CoapplicantIncome, a.LoanAmount, a.Loan_Amount_Term,
         CAST(a.Credit_History AS VARCHAR) AS Credit_History, a.Property_Area,
         CASE WHEN a.Loan_Status = 'Y' THEN 0 ELSE 1 END AS label
  FROM loan_applications a JOIN holdout_pins p ON a.Loan_ID = p.Loan_ID
)"""

_SCORED = f"""
facts AS (
  SELECT Loan_ID, max({_LABEL}) AS label, min(branch_code) AS branch_code
  FROM loan_applications GROUP BY Loan_ID
),
uniq AS (
  SELECT DISTINCT ON (score_id) score_id, Loan_ID, model_name, model_version, scored_at,
         map_keys(detailed_prediction.probabilities) AS keys,
         map_values(detailed_prediction.probabilities) AS "values",
         map_extract_value(detailed_prediction.probabilities, '0') AS p0,
         map_extract_value(detailed_prediction.probabilities, '1') AS p1
  FROM model_scores WHERE detailed_prediction IS NOT NULL
),
scored AS (
  SELECT u.*, f.label, f.branch_code, CASE WHEN u.p1 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM uniq u JOIN facts f ON u.Loan_ID = f.Loan_ID
)"""

_UNIQUE_SCORES = """
uniq AS (
  SELECT DISTINCT ON (score_id) score_id, model_name, scored_at,
         map_extract_value(detailed_prediction.probabilities, '1') AS p1
  FROM model_scores WHERE detailed_prediction IS NOT NULL
)"""

_PAIRS = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value FROM train" for c in _CATEGORIES)

_DICTIONARY = f"""{_SPLIT_ROWS},
train AS (SELECT * FROM split_rows WHERE side = 'train'),
pairs AS ({_PAIRS}),
value_counts AS (SELECT col, value, count(*) AS n FROM pairs GROUP BY col, value),
dict AS (
  SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n
  FROM value_counts WHERE value IS NOT NULL
),
sizes AS (SELECT col, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY col)"""


def _schema_rows(table: str) -> str:
    return f"""
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name AS name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(column_type) END AS type,
       true AS nullable
FROM (DESCRIBE {table})"""


TRAINING_SCHEMA = _schema_rows("loan_applications")
UNLABELLED_SCHEMA = _schema_rows("new_applications")

PROJECTED_ROWS = f"""
SELECT Loan_ID, Gender, Married, Dependents, Education, Self_Employed,
       ApplicantIncome, CoapplicantIncome, LoanAmount, Loan_Amount_Term,
       CAST(Credit_History AS VARCHAR) AS Credit_History, Property_Area, {_LABEL} AS label
FROM loan_applications"""

WITHOUT_STATUS = "SELECT * EXCLUDE (Loan_Status) FROM loan_applications"

CREDIT_HISTORY_TEXT = "SELECT Loan_ID, CAST(Credit_History AS VARCHAR) AS Credit_History FROM loan_applications"

ENCODED_LABELS = f"SELECT Loan_ID, Loan_Status, {_LABEL} AS label FROM loan_applications"

MARKED_PREPARED_ROWS = f"""
WITH {_SPLIT_ROWS}
SELECT * EXCLUDE (side) FROM split_rows"""

PINNED_APPLICATION_ROWS = "SELECT * FROM loan_applications WHERE Loan_ID IN (SELECT Loan_ID FROM holdout_pins)"

REJECTED_PREPARED_ROWS = f"WITH {_PREPARED} SELECT * FROM prepared WHERE label = 1"

DISTINCT_APPLICATIONS = "SELECT DISTINCT * FROM loan_applications"

PINNED_ROWS = f"WITH {_PINNED_ROWS} SELECT * FROM pinned_rows"

HASH_TEST_PLUS_PINNED = f"""
WITH {_PREPARED}, {_PINNED_ROWS}
SELECT * FROM prepared WHERE {_u(42)} >= 0.8
UNION ALL
SELECT * FROM pinned_rows"""

HASH_TRAIN_EXCEPT_PINNED = f"""
WITH {_PREPARED}, {_PINNED_ROWS}
SELECT * FROM prepared WHERE {_u(42)} < 0.8
EXCEPT
SELECT * FROM pinned_rows"""

LABEL_CLASS_COUNTS = f"""
SELECT 'label' AS "column", count(*) AS n_classes, count(*) = 2 AS is_binary
FROM (SELECT DISTINCT {_LABEL} AS v FROM loan_applications)
UNION ALL
SELECT 'Loan_Status', count(*), count(*) = 2 FROM (SELECT DISTINCT Loan_Status FROM loan_applications)"""

CLASS_ROLES = f"""
WITH {_PREPARED},
c AS (SELECT label, count(*) AS count FROM prepared GROUP BY label)
SELECT label, count,
       CASE WHEN row_number() OVER (ORDER BY count, label) = 1 THEN 'minority' ELSE 'majority' END AS role
FROM c"""

HASH_SIDES = f"""
WITH {_PREPARED}
SELECT Loan_ID, label, {_u(42)} AS u, CASE WHEN {_u(42)} < 0.8 THEN 'train' ELSE 'test' END AS side
FROM prepared"""

STRATIFIED_COUNTS = f"""
WITH {_PREPARED},
s AS (SELECT label, CASE WHEN {_u(42)} < 0.8 THEN 'train' ELSE 'test' END AS side FROM prepared),
c AS (SELECT label, side, count(*) AS count FROM s GROUP BY label, side)
SELECT label, side, count, count / sum(count) OVER (PARTITION BY label) AS share FROM c"""

CLASS_DISTRIBUTION = f"""
WITH {_SPLIT_ROWS}
SELECT side AS scope, label, count(*) AS count FROM split_rows GROUP BY side, label
UNION ALL
SELECT 'all', label, count(*) FROM split_rows GROUP BY label"""

TRAINING_SPLIT = f"WITH {_SPLIT_ROWS} SELECT * FROM split_rows"

PIN_PLACEMENT = f"""
WITH {_SPLIT_ROWS},
r AS (SELECT * FROM split_rows WHERE Loan_ID IN (SELECT Loan_ID FROM holdout_pins))
SELECT h.Loan_ID, h.marker,
       count(*) FILTER (WHERE r.side = 'train') AS rows_train,
       count(*) FILTER (WHERE r.side = 'test') AS rows_test,
       coalesce(list_sort(list_distinct(list(r.Gender) FILTER (WHERE r.side = 'test'))), []::VARCHAR[]) AS gender_values
FROM holdout_pins h LEFT JOIN r ON h.Loan_ID = r.Loan_ID
GROUP BY h.Loan_ID, h.marker"""

_NESTED = f"""
nested AS (
  SELECT *, CASE WHEN side = 'test' THEN 'test'
                 WHEN {_u(43)} < 0.8 THEN 'train' ELSE 'validation' END AS split
  FROM split_rows
)"""

NESTED_SPLIT = f"WITH {_SPLIT_ROWS}, {_NESTED} SELECT Loan_ID, label, split FROM nested"

SPLIT_LEAKAGE = f"""
WITH {_SPLIT_ROWS}, {_NESTED},
ids AS (
  SELECT Loan_ID, bool_or(split = 'train') AS t, bool_or(split = 'validation') AS v, bool_or(split = 'test') AS s,
         Loan_ID IN (SELECT Loan_ID FROM holdout_pins) AS pinned
  FROM nested GROUP BY Loan_ID
)
SELECT 'train_test' AS "check", count(*) FILTER (WHERE t AND s) AS violations FROM ids
UNION ALL SELECT 'train_validation', count(*) FILTER (WHERE t AND v) FROM ids
UNION ALL SELECT 'validation_test', count(*) FILTER (WHERE v AND s) FROM ids
UNION ALL SELECT 'pinned_outside_test', count(*) FILTER (WHERE pinned AND (t OR v)) FROM ids
UNION ALL SELECT 'rows_lost', (SELECT count(*) FROM prepared) - (SELECT count(*) FROM nested)"""

PROBABILITY_KEYS = "SELECT score_id, map_keys(detailed_prediction.probabilities) AS keys FROM model_scores"

PROBABILITY_VALUES = 'SELECT score_id, map_values(detailed_prediction.probabilities) AS "values" FROM model_scores'

THRESHOLD_CLASSES = """
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id,
         map_extract_value(detailed_prediction.probabilities, '1') AS score
  FROM model_scores
)
SELECT score_id, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted FROM s"""

FLAT_PROBABILITIES = f'WITH {_SCORED} SELECT score_id, label, prediction, keys, "values", p0, p1 FROM scored'

PREDICTED_REJECTS = f"""
WITH {_SCORED}
SELECT score_id, model_name, Loan_ID, label, prediction, p1 FROM scored WHERE prediction = 1"""

_MISCLASSIFIED = """
wrong AS (
  SELECT score_id, model_name, Loan_ID, label, prediction, p1,
         CASE WHEN label = 0 AND prediction = 1 THEN 'false_positive' ELSE 'false_negative' END AS kind
  FROM scored WHERE label <> prediction
)"""

MISCLASSIFIED = f"WITH {_SCORED}, {_MISCLASSIFIED} SELECT * FROM wrong"

FIRST_ERRORS_PER_KIND = f"""
WITH {_SCORED}, {_MISCLASSIFIED}
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY score_id) AS r FROM wrong
) WHERE r <= 20"""

CONFUSION_COUNTS = f"""
WITH {_SCORED}
SELECT model_name, label, prediction, count(*) AS count FROM scored GROUP BY model_name, label, prediction"""

PREDICTION_COUNTS = f"""
WITH {_UNIQUE_SCORES}
SELECT model_name, CASE WHEN p1 > 0.5 THEN 1 ELSE 0 END AS prediction, count(*) AS count
FROM uniq GROUP BY ALL"""

ACCURACY_ERROR = f"""
WITH {_SCORED}
SELECT model_name, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM scored GROUP BY model_name"""


def _auc(group: str) -> str:
    """AUC per group by comparing every pair of distinct scores (fine for a check)."""
    return f"""
c AS (SELECT {group}, p1, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY {group}, p1),
u AS (
  SELECT {', '.join(f'x.{g}' for g in group.split(', '))},
         sum(x.pos * y.neg * CASE WHEN y.p1 < x.p1 THEN 1.0 WHEN y.p1 = x.p1 THEN 0.5 ELSE 0.0 END) AS u
  FROM c x JOIN c y USING ({group}) GROUP BY ALL
),
t AS (SELECT {group}, count(*) AS rows, sum(label) AS P, sum(1 - label) AS N FROM scored GROUP BY {group}),
a AS (SELECT t.*, CASE WHEN P > 0 AND N > 0 THEN u.u / (P * N) END AS auc FROM t JOIN u USING ({group}))"""


AUC_RANKING = f"""
WITH {_SCORED}, {_auc('model_name')}
SELECT model_name, rows, auc,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) AS INTEGER) AS rank
FROM a"""

MODEL_SCORECARD = f"""
WITH {_SCORED}, {_auc('model_name, model_version')},
cells AS (
  SELECT model_name, model_version,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY model_name, model_version
)
SELECT a.model_name, a.model_version, a.rows, tp, fp, tn, fn, (tp + tn) / a.rows AS accuracy, a.auc
FROM a JOIN cells USING (model_name, model_version)"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED},
cut AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(k)),
cells AS (
  SELECT model_name, threshold,
         count(*) FILTER (WHERE label = 1 AND p1 > threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND p1 > threshold) AS fp,
         count(*) FILTER (WHERE label = 0 AND NOT coalesce(p1 > threshold, false)) AS tn,
         count(*) FILTER (WHERE label = 1 AND NOT coalesce(p1 > threshold, false)) AS fn
  FROM scored, cut GROUP BY model_name, threshold
)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM cells"""

BRANCH_ERROR_RATES = f"""
WITH {_SCORED}
SELECT model_name, branch_code, count(*) AS rows,
       count(*) FILTER (WHERE label <> prediction) AS errors,
       count(*) FILTER (WHERE label <> prediction) / count(*) AS error_rate
FROM scored GROUP BY model_name, branch_code"""

SCORE_DRIFT = f"""
WITH {_UNIQUE_SCORES}
SELECT model_name, strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rows,
       avg(p1) AS mean_p1, avg(CASE WHEN p1 > 0.5 THEN 1.0 ELSE 0.0 END) AS reject_share
FROM uniq GROUP BY ALL"""


def _null_counts(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, (count(*) - count({c})) / count(*) AS null_share FROM {table}"
        for c in columns
    )


_LABELLED_COLUMNS = _REQUIRED + ["Loan_Status", "branch_code", "applied_at", "loaded_at", "source_file"]
_UNLABELLED_COLUMNS = _REQUIRED + ["branch_code", "received_at"]

NULL_PROFILE = (
    _null_counts("loan_applications", _LABELLED_COLUMNS)
    + " UNION ALL "
    + _null_counts("new_applications", _UNLABELLED_COLUMNS)
)

_STRING_COLUMNS = [
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "Property_Area",
    "Loan_Status",
    "branch_code",
    "source_file",
]

CATEGORY_CARDINALITY = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_values, "
    f"count(DISTINCT {c}) + 1 > 32 AS too_many FROM loan_applications"
    for c in _STRING_COLUMNS
)

_SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
       WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END"""

SCORING_TYPE_ALIGNMENT = f"""
WITH {_PREPARED},
train_types AS (SELECT column_name, {_SPARK_TYPE} AS train_type FROM (DESCRIBE SELECT * FROM prepared)),
score_types AS (SELECT column_name, {_SPARK_TYPE} AS score_type FROM (DESCRIBE new_applications)),
lossy AS (
  SELECT 'Credit_History' AS column_name,
         count(*) FILTER (WHERE Credit_History IS NOT NULL
                          AND (isnan(Credit_History) OR Credit_History <> floor(Credit_History))) AS lossy_rows
  FROM new_applications
)
SELECT t.column_name AS "column", train_type, score_type,
       CASE WHEN train_type = score_type THEN 0 ELSE coalesce(l.lossy_rows, 0) END AS lossy_rows
FROM train_types t JOIN score_types s USING (column_name) LEFT JOIN lossy l USING (column_name)
WHERE t.column_name <> 'label'"""

DICTIONARIES = f"""
WITH {_DICTIONARY}
SELECT col AS "column", value, idx AS "index", n AS count FROM dict
UNION ALL
SELECT s.col, NULL, s.size, coalesce(c.n, 0) FROM sizes s LEFT JOIN value_counts c ON c.col = s.col AND c.value IS NULL"""

TEST_GENDER_ENCODING = f"""
WITH {_DICTIONARY},
test AS (SELECT * FROM split_rows WHERE side = 'test'),
coded AS (
  SELECT t.Gender, coalesce(d.idx, (SELECT size FROM sizes WHERE col = 'Gender')) AS GenderIndex
  FROM test t LEFT JOIN dict d ON d.col = 'Gender' AND d.value = t.Gender
)
SELECT Gender, GenderIndex, count(*) AS count FROM coded GROUP BY ALL"""


def _slot(col: str) -> str:
    return (
        f"coalesce((SELECT idx FROM dict WHERE col = '{col}' AND value = train.{col}), "
        f"(SELECT size FROM sizes WHERE col = '{col}'))"
    )


_VECTOR = "[" + ", ".join([_slot(c) for c in _CATEGORIES] + [f"coalesce(CAST({n} AS DOUBLE), 'NaN'::DOUBLE)" for n in _NUMERICS]) + "]"

SPARSE_TRAIN_VECTORS = f"""
WITH {_DICTIONARY},
v AS (SELECT Loan_ID, {_VECTOR} AS x FROM train),
s AS (SELECT Loan_ID, x, list_filter(range(len(x)), lambda i: x[i + 1] <> 0) AS idx FROM v)
SELECT Loan_ID, CAST(len(x) AS INTEGER) AS size, CAST(idx AS INTEGER[]) AS indices,
       list_transform(idx, lambda i: x[i + 1]) AS "values"
FROM s"""

_NEW_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS col, "
    + (
        "CASE WHEN Credit_History = floor(Credit_History) THEN CAST(CAST(Credit_History AS BIGINT) AS VARCHAR) "
        "ELSE CAST(Credit_History AS VARCHAR) END"
        if c == "Credit_History"
        else c
    )
    + " AS value FROM new_applications"
    for c in _CATEGORIES
)

UNSEEN_CATEGORIES = f"""
WITH {_DICTIONARY},
new_pairs AS ({_NEW_PAIRS})
SELECT col AS "column", value, count(*) AS rows FROM new_pairs
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.col = new_pairs.col AND d.value = new_pairs.value)
GROUP BY col, value"""

MONTHLY_APPROVAL_RATES = f"""
SELECT strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month, Property_Area, count(*) AS rows,
       count(*) FILTER (WHERE Loan_Status = 'Y') AS approved,
       count(*) FILTER (WHERE Loan_Status = 'Y') / count(*) AS approval_rate
FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY ALL"""

LATE_ARRIVALS = """
SELECT strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(applied_at) > 30 * 86400000000) AS late_rows,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(applied_at)) / 86400000000)) AS BIGINT) AS max_delay_days
FROM loan_applications GROUP BY ALL"""

RESUBMISSIONS = f"""
WITH {_PREPARED},
raw AS (SELECT Loan_ID, count(*) AS raw_rows, min(applied_at) AS first_applied, max(applied_at) AS last_applied
        FROM loan_applications GROUP BY Loan_ID),
d AS (SELECT Loan_ID, count(*) AS distinct_rows, list_sort(list_distinct(list(label))) AS labels
      FROM prepared GROUP BY Loan_ID)
SELECT Loan_ID, raw_rows, distinct_rows, first_applied, last_applied, labels
FROM d JOIN raw USING (Loan_ID) WHERE distinct_rows >= 2"""

_FIELDS = (
    "list_transform(regexp_extract_all(text || ',', '(\"[^\"]*\"|[^,\"]*),', 1), "
    "lambda f: regexp_replace(f, '^\"(.*)\"$', '\\1'))"
)

_LINES = f"""
cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM intake_lines
),
headers AS (SELECT file_name, {_FIELDS} AS header FROM cleaned WHERE line_no = 1),
data AS (
  SELECT c.file_name, c.line_no, c.line, c.text, {_FIELDS} AS fields, h.header
  FROM cleaned c LEFT JOIN headers h ON c.file_name = h.file_name WHERE c.line_no > 1
)"""


def _raw(col: str) -> str:
    return f"nullif(fields[list_position(header, '{col}')], '')"


_BAD_INTEGER = " ".join(
    f"WHEN {_raw(c)} IS NOT NULL AND NOT (regexp_full_match({_raw(c)}, '[+-]?[0-9]+') "
    f"AND TRY_CAST({_raw(c)} AS INTEGER) IS NOT NULL) THEN 'not_integer:{c}'"
    for c in _INTEGERS
)

_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in _REQUIRED) + "]"

_TYPED = ", ".join(
    (f"TRY_CAST({_raw(c)} AS INTEGER) AS {c}" if c in _INTEGERS else f"{_raw(c)} AS {c}")
    for c in _REQUIRED + ["Loan_Status"]
)

PARSED_INTAKE_LINES = f"""
WITH {_LINES},
judged AS (
  SELECT *, CASE WHEN header IS NULL THEN 'missing_header'
                 WHEN NOT list_has_all(header, {_REQUIRED_LIST}) THEN 'bad_header'
                 WHEN trim(text) = '' THEN 'blank'
                 WHEN len(fields) <> len(header) THEN 'field_count'
                 {_BAD_INTEGER}
            END AS reason
  FROM data
)
SELECT file_name, line_no, {_TYPED} FROM judged WHERE reason IS NULL"""

INFERRED_CSV_TYPES = f"""
WITH {_LINES},
labelled AS (SELECT * FROM data WHERE file_name LIKE '%/labelled\\_%' ESCAPE '\\'
             AND trim(text) <> '' AND len(fields) = len(header)),
vals AS (SELECT CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS position, unnest(fields) AS v FROM labelled),
stats AS (
  SELECT position,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS all_int,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS all_long,
         bool_and(regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS all_double
  FROM vals WHERE v <> '' GROUP BY position
),
first_header AS (
  SELECT header FROM headers WHERE file_name LIKE '%/labelled\\_%' ESCAPE '\\' ORDER BY file_name LIMIT 1
),
names AS (
  SELECT CAST(generate_subscripts(header, 1) - 1 AS INTEGER) AS position, unnest(header) AS name FROM first_header
)
SELECT n.position, n.name,
       CASE WHEN s.all_int THEN 'int' WHEN s.all_long THEN 'bigint' WHEN s.all_double THEN 'double'
            ELSE 'string' END AS type
FROM names n LEFT JOIN stats s USING (position)"""

CATEGORICAL_COLUMNS = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}')" for i, c in enumerate(_CATEGORIES)
) + ") t(position, name)"

NUMERIC_COLUMNS = "SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_NUMERICS)) + ") t(position, name)"

FEATURE_LAYOUT = "SELECT * FROM (VALUES " + ", ".join(
    [f"({i}, '{c}Index', 'category')" for i, c in enumerate(_CATEGORIES)]
    + [f"({i + len(_CATEGORIES)}, '{c}', 'numeric')" for i, c in enumerate(_NUMERICS)]
) + ") t(slot, name, kind)"


def _row_slot(col: str) -> str:
    return (
        f"coalesce((SELECT idx FROM dict WHERE col = '{col}' AND value = r.{col}), "
        f"(SELECT size FROM sizes WHERE col = '{col}'))"
    )


_ROW_VECTOR = "[" + ", ".join(
    [_row_slot(c) for c in _CATEGORIES] + [f"coalesce(CAST(r.{n} AS DOUBLE), 'NaN'::DOUBLE)" for n in _NUMERICS]
) + "]"

# Dense feature vectors of every split row: indexes learned on train, numerics as doubles, NaN for null.
ASSEMBLED_VECTORS = f"""
WITH {_DICTIONARY}
SELECT r.Loan_ID, r.side, r.label, {_ROW_VECTOR} AS features FROM split_rows r"""

# Ten equal-width bins of p1 per model: predicted mean against observed share of label 1.
SCORE_CALIBRATION = f"""
WITH {_SCORED},
b AS (SELECT *, CAST(least(floor(p1 * 10), 9) AS INTEGER) AS bin FROM scored)
SELECT model_name, bin, bin / 10.0 AS p1_low, (bin + 1) / 10.0 AS p1_high, count(*) AS rows,
       avg(p1) AS mean_p1, avg(CAST(label AS DOUBLE)) AS observed_share
FROM b GROUP BY model_name, bin"""

# Data lines per delivered file and outcome: 'good' or the quarantine reason.
INTAKE_OUTCOMES = f"""
WITH {_LINES},
judged AS (
  SELECT *, CASE WHEN header IS NULL THEN 'missing_header'
                 WHEN NOT list_has_all(header, {_REQUIRED_LIST}) THEN 'bad_header'
                 WHEN trim(text) = '' THEN 'blank'
                 WHEN len(fields) <> len(header) THEN 'field_count'
                 {_BAD_INTEGER}
            END AS reason
  FROM data
)
SELECT file_name, coalesce(reason, 'good') AS outcome, count(*) AS lines FROM judged GROUP BY ALL"""

# Test rows per branch (an id's smallest branch code): the row counts behind the forest's per-branch accuracy.
TEST_ROWS_PER_BRANCH = f"""
WITH {_SPLIT_ROWS},
branches AS (SELECT Loan_ID, min(branch_code) AS branch_code FROM loan_applications GROUP BY Loan_ID)
SELECT b.branch_code, count(*) AS rows
FROM split_rows s JOIN branches b ON s.Loan_ID = b.Loan_ID
WHERE s.side = 'test' GROUP BY b.branch_code"""

SCORED_SNAPSHOTS = """
WITH s AS (SELECT DISTINCT score_id, Loan_ID, model_name, model_version, scored_at FROM model_scores),
fits AS (
  SELECT s.*, a.* EXCLUDE (Loan_ID), row_number() OVER (
    PARTITION BY s.score_id ORDER BY a.loaded_at DESC NULLS LAST, a.applied_at DESC, a.Gender DESC NULLS LAST,
    a.Married DESC NULLS LAST, a.Dependents DESC NULLS LAST, a.Education DESC, a.Self_Employed DESC NULLS LAST,
    a.ApplicantIncome DESC, a.CoapplicantIncome DESC, a.LoanAmount DESC NULLS LAST, a.Loan_Amount_Term DESC NULLS LAST,
    a.Credit_History DESC NULLS LAST, a.Property_Area DESC) AS k
  FROM s LEFT JOIN loan_applications a ON a.Loan_ID = s.Loan_ID AND a.loaded_at <= s.scored_at
)
SELECT score_id, Loan_ID, model_name, model_version, scored_at, loaded_at, Gender, Married, Dependents, Education,
       Self_Employed, ApplicantIncome, CoapplicantIncome, LoanAmount, Loan_Amount_Term, Credit_History, Property_Area
FROM fits WHERE k = 1"""

_SPELLED = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
_SPELLED_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS col, {c} AS value, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t in ("loan_applications", "new_applications")
    for c in _SPELLED
)

CATEGORY_SPELLINGS = f"""
WITH v AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS form FROM ({_SPELLED_VALUES})),
f AS (SELECT col, lower(form) AS category, form, table_name, sum(n) AS n FROM v GROUP BY ALL),
best AS (SELECT col, category, form, row_number() OVER (PARTITION BY col, category ORDER BY table_name, n DESC, form) AS k FROM f)
SELECT v.table_name, v.col, v.value, nullif(best.form, ''), v.n
FROM v JOIN best ON best.col = v.col AND best.category = lower(v.form) AND best.k = 1"""

# Distance of each field's monthly values in new applications from the labelled history.
FEATURE_DRIFT = """
WITH history AS (
    SELECT DISTINCT Loan_ID, Gender, Married, Dependents, Education, Self_Employed,
        CAST(ApplicantIncome AS VARCHAR) AS ApplicantIncome, CAST(CoapplicantIncome AS VARCHAR) AS CoapplicantIncome,
        CAST(LoanAmount AS VARCHAR) AS LoanAmount, CAST(Loan_Amount_Term AS VARCHAR) AS Loan_Amount_Term,
        CAST(Credit_History AS VARCHAR) AS Credit_History, Property_Area
    FROM loan_applications
), fresh AS (
    SELECT DISTINCT strftime(received_at, '%Y-%m') AS month, Loan_ID, Gender, Married, Dependents, Education, Self_Employed,
        CAST(ApplicantIncome AS VARCHAR) AS ApplicantIncome, CAST(CoapplicantIncome AS VARCHAR) AS CoapplicantIncome,
        CAST(LoanAmount AS VARCHAR) AS LoanAmount, CAST(Loan_Amount_Term AS VARCHAR) AS Loan_Amount_Term,
        CAST(CAST(Credit_History AS BIGINT) AS VARCHAR) AS Credit_History, Property_Area
    FROM new_applications
), old_values AS (
    SELECT field, v, count(*) AS n FROM history UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (Loan_ID)))) GROUP BY ALL
), new_values AS (
    SELECT month, field, v, count(*) AS n
    FROM fresh UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (Loan_ID, month)))) GROUP BY ALL
), points AS (
    SELECT month, field, v FROM (SELECT DISTINCT month FROM fresh), (SELECT field, v FROM old_values UNION SELECT field, v FROM new_values)
), shares AS (
    SELECT p.month, p.field, p.field IN ('ApplicantIncome', 'CoapplicantIncome', 'LoanAmount', 'Loan_Amount_Term') AS is_number, p.v,
        coalesce(n.n, 0) AS new_n, coalesce(o.n, 0) AS old_n
    FROM points p
    LEFT JOIN new_values n ON p.month = n.month AND p.field = n.field AND p.v IS NOT DISTINCT FROM n.v
    LEFT JOIN old_values o ON p.field = o.field AND p.v IS NOT DISTINCT FROM o.v
), sums AS (
    SELECT *, sum(new_n) OVER every AS new_rows, sum(old_n) OVER every AS old_rows,
        sum(new_n) OVER below AS new_below, sum(old_n) OVER below AS old_below
    FROM shares
    WINDOW every AS (PARTITION BY month, field),
        below AS (PARTITION BY month, field ORDER BY CASE WHEN is_number THEN CAST(v AS DOUBLE) END NULLS FIRST)
)
SELECT month, field, CASE WHEN is_number THEN 'numeric' ELSE 'category' END AS kind, CAST(max(new_rows) AS BIGINT) AS rows,
    CASE WHEN is_number THEN max(abs(new_below / new_rows - old_below / old_rows))
        ELSE sum(abs(new_n / new_rows - old_n / old_rows)) / 2 END AS distance
FROM sums GROUP BY month, field, is_number
"""
