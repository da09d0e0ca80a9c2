-- Every visit row with the sorted names of the row-level rules it breaks.
SELECT visit_id, list_sort(list_filter([
    CASE WHEN visit_id IS NULL THEN 'not_null:visit_id' END,
    CASE WHEN patient_id IS NULL THEN 'not_null:patient_id' END,
    CASE WHEN provider_id IS NULL THEN 'not_null:provider_id' END,
    CASE WHEN department_id IS NULL THEN 'not_null:department_id' END,
    CASE WHEN visit_start IS NULL THEN 'not_null:visit_start' END,
    CASE WHEN visit_type IS NULL THEN 'not_null:visit_type' END,
    CASE WHEN visit_status IS NULL THEN 'not_null:visit_status' END,
    CASE WHEN coalesce(length(visit_type) > 30, false) THEN 'length:visit_type' END,
    CASE WHEN coalesce(length(visit_status) > 20, false) THEN 'length:visit_status' END,
    CASE WHEN coalesce(length(chief_complaint) > 200, false) THEN 'length:chief_complaint' END,
    CASE WHEN coalesce(visit_type IS NOT NULL AND upper(visit_type) NOT IN ('OUTPATIENT', 'EMERGENCY', 'TELEHEALTH'), false) THEN 'ck_visit_type' END,
    CASE WHEN coalesce(visit_status IS NOT NULL AND upper(visit_status) NOT IN ('BOOKED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS', 'COMPLETED'), false) THEN 'ck_visit_status' END,
    CASE WHEN coalesce(visit_end < visit_start, false) THEN 'ck_visit_time' END,
    CASE WHEN NOT ((scheduled_start IS NULL AND scheduled_end IS NULL) OR coalesce(scheduled_end > scheduled_start, false)) THEN 'ck_scheduled_time' END
  ], lambda x: x IS NOT NULL)) AS broken_rules
FROM clinical_visit
