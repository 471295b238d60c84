-- Spells linked to more than one patient, over populated rows.
WITH p AS (
  SELECT * FROM inpatient_episodes
  WHERE NOT (EpisodeId IS NULL AND SpellID IS NULL AND PatientHash IS NULL AND AdmissionDate IS NULL
    AND DischargeDate IS NULL AND EpisodeStart IS NULL AND EpisodeEnd IS NULL AND EpisodeOrder IS NULL
    AND Ward IS NULL AND Specialty IS NULL AND AdmissionMethod IS NULL AND Diagnosis_1 IS NULL
    AND Diagnosis_2 IS NULL AND Diagnosis_3 IS NULL AND Diagnosis_4 IS NULL AND Procedure_1 IS NULL
    AND Procedure_1_desc IS NULL AND Procedure_2 IS NULL AND Procedure_3 IS NULL)
), per AS (
  SELECT SpellID, count(DISTINCT PatientHash) AS m FROM p
  WHERE SpellID IS NOT NULL AND PatientHash IS NOT NULL GROUP BY SpellID
)
SELECT 'inpatient_episodes' AS "table", 'SpellID' AS left_key, 'PatientHash' AS right_key,
       'spell_to_patient' AS relationship, count(*) AS left_entities_n,
       count_if(m = 1) AS left_linked_to_one_right_n, count_if(m > 1) AS left_linked_to_multiple_right_n,
       coalesce(max(m), 0) AS max_right_per_left
FROM per
