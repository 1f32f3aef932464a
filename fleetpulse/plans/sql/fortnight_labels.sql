-- uses: fortnight_report
SELECT id_zona, printf('%dh %dmin', downtime_min // 60, downtime_min % 60) AS downtime_label,
    printf('%dh %dmin', projected_downtime_min // 60, projected_downtime_min % 60) AS projection_label,
    printf('%s%dh %dmin', if(rise < 0, '-', '+'), abs(rise) // 60, abs(rise) % 60) AS downtime_change_label,
    if(points < 0, '-', '+') || (abs(points) / 100)::VARCHAR || '%' AS availability_change_label
FROM (SELECT *, downtime_min - previous_downtime_min AS rise FROM fortnight_report)
