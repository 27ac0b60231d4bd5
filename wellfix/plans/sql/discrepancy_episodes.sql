SELECT opened_revision_id, e.uwi_10, opened_at, n.revised_at AS closed_at, n.vendor AS closed_by, peak_m
FROM (SELECT uwi_10, arg_min(revision_id, step) AS opened_revision_id, min(revised_at) AS opened_at,
             max(spread_m) AS peak_m, max(step) AS last_step
      FROM (SELECT *, step - row_number() OVER (PARTITION BY uwi_10 ORDER BY step) AS run FROM revision_states
            WHERE disputed)
      GROUP BY uwi_10, run) e
LEFT JOIN revision_states n ON n.uwi_10 = e.uwi_10 AND n.step = last_step + 1
