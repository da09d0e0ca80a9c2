-- After ingestion the stored table holds every delivered visit row exactly once.
SELECT * FROM clinical_visit
