SELECT a.mtr_number, a.hes_vendor_id, a.installed_on,
       min(read_date) FILTER (hes_cnt > 0) AS first_upstream_on,
       min(read_date) FILTER (blp_cnt > 0) AS first_downstream_on,
       min(read_date) FILTER (blp_cnt >= a.quota) AS first_complete_on,
       CASE WHEN first_complete_on IS NOT NULL THEN 'complete'
            WHEN first_downstream_on IS NOT NULL THEN 'downstream'
            WHEN first_upstream_on IS NOT NULL THEN 'upstream'
            ELSE 'silent' END AS stage
FROM active a
LEFT JOIN any_meter_days d ON d.mtr_number = a.mtr_number AND read_date >= a.installed_on
WHERE a.installed_on BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
GROUP BY a.mtr_number, a.hes_vendor_id, a.installed_on
