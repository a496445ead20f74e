WITH points AS (FROM $query(features/workout_cohort_ranks))
FROM $query(features/marks_from_points)
