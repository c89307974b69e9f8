"""Shared SQL definitions, in DuckDB's dialect, of the record sets the
reports build on. The reports' SQL statements state each result over the
stored tables ``responses``, ``irt_3pl`` and ``irt_ability``; the tests run
them in DuckDB next to the Spark plans.
"""

# Answer records with typed test_id, ques_no, attempt and crt_yn.
TYPED_RESPONSES = r"""
typed AS (
  SELECT stu_id,
         CASE WHEN regexp_full_match(trim(test_id), '[0-9]+')
              THEN TRY_CAST(trim(test_id) AS INTEGER) END AS test_id,
         ques_id,
         CASE WHEN regexp_full_match(trim(ques_no), '[0-9]+')
              THEN TRY_CAST(trim(ques_no) AS INTEGER) END AS ques_no,
         CASE WHEN crt_yn = 'Y' THEN 1 WHEN crt_yn = 'N' THEN 0 END AS crt_yn,
         CASE WHEN regexp_full_match(trim(attempt), '[0-9]+')
              THEN TRY_CAST(trim(attempt) AS INTEGER) END AS attempt,
         answer_dttm, uuid, reg_dttm
  FROM responses
)"""

# Final answers: latest record per student, test, item and attempt.
FINAL_ANSWERS = TYPED_RESPONSES + r""",
final_answers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stu_id, test_id, ques_id, attempt
                                 ORDER BY reg_dttm DESC NULLS LAST, uuid DESC) AS rn
    FROM typed
    WHERE test_id IS NOT NULL AND attempt IS NOT NULL AND crt_yn IS NOT NULL)
  WHERE rn = 1
),
scored AS (SELECT * FROM final_answers WHERE attempt = 1)"""

# Item calibrations with their text write time parsed as UTC.
ITEM_TIME = r"""CASE WHEN regexp_full_match(reg_dttm,
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
  THEN TRY_CAST(reg_dttm || '+00' AS TIMESTAMPTZ) END"""

CURRENT_ITEMS = r"""
items_t AS (
  SELECT test_id, ques_id, difficulty, discrimination, guessing, uuid,
         """ + ITEM_TIME + r""" AS reg_dttm
  FROM irt_3pl WHERE test_id IS NOT NULL
),
cur_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY test_id, ques_id
                                 ORDER BY reg_dttm DESC NULLS LAST, uuid DESC) AS rn
    FROM items_t)
  WHERE rn = 1
)"""

CURRENT_ABILITIES = r"""
cur_abilities AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stu_id, test_id
                                 ORDER BY reg_dttm DESC NULLS LAST, uuid DESC) AS rn
    FROM irt_ability WHERE test_id IS NOT NULL)
  WHERE rn = 1
)"""

# 3PL probability of the joined columns.
PROBABILITY = (
    "(guessing + (1 - guessing) / (1 + EXP(-1.702e0 * discrimination * (ability - difficulty))))"
)

# Scored answers joined to current item and ability; NULL and NaN P left out.
MODEL_ROWS = FINAL_ANSWERS + "," + CURRENT_ITEMS + "," + CURRENT_ABILITIES + r""",
model AS (
  SELECT * FROM (
    SELECT s.stu_id, s.test_id, s.ques_id, s.crt_yn, CAST(s.crt_yn AS DOUBLE) AS y,
           i.difficulty, i.discrimination, i.guessing, a.ability,
           i.guessing + (1 - i.guessing)
             / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty))) AS p
    FROM scored AS s
    JOIN cur_items AS i ON s.test_id = i.test_id AND s.ques_id = i.ques_id
    JOIN cur_abilities AS a ON s.stu_id = a.stu_id AND s.test_id = a.test_id)
  WHERE p IS NOT NULL AND NOT isnan(p)
)"""
