-- Coverage in force at each visit and the chosen plan and member.
WITH v AS (SELECT DISTINCT visit_id, patient_id, visit_start FROM clinical_visit),
c AS (SELECT DISTINCT * FROM insurance_coverage),
j AS (
  SELECT v.*, c.plan_id, c.member_id, c.is_primary, c.start_date,
         row_number() OVER (PARTITION BY v.visit_id, v.patient_id, v.visit_start
                            ORDER BY c.is_primary DESC, c.start_date DESC, c.plan_id ASC,
                                     c.member_id ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY v.visit_id, v.patient_id, v.visit_start) AS covering_rows
  FROM v JOIN c ON c.patient_id = v.patient_id AND c.start_date <= CAST(v.visit_start AS DATE)
              AND (c.end_date IS NULL OR c.end_date >= CAST(v.visit_start AS DATE))
)
SELECT visit_id, patient_id, visit_start, covering_rows, plan_id, member_id FROM j WHERE rn = 1
UNION ALL
SELECT v.visit_id, v.patient_id, v.visit_start, 0, NULL, NULL FROM v
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.patient_id = v.patient_id AND c.start_date <= CAST(v.visit_start AS DATE)
                    AND (c.end_date IS NULL OR c.end_date >= CAST(v.visit_start AS DATE)))
