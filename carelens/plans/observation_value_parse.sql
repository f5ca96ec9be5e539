-- Every observation value as a finite double where it is one, and the quarantine flag.
SELECT seq, v AS value_num, v IS NOT NULL AS parsed, coalesce(TYPE = 'numeric' AND v IS NULL, false) AS quarantined
FROM (SELECT seq, TYPE, CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)) THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v FROM observations) o
