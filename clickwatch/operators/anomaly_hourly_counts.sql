SELECT anomaly,
       CAST(DATE '1970-01-01' + CAST(floor(epoch(window_end) / 86400) AS INTEGER) AS VARCHAR) || '--'
           || lpad(CAST(CAST(floor((CAST(epoch(window_end) AS BIGINT) % 86400) / 3600) AS INTEGER) AS VARCHAR), 2, '0')
           AS bucket,
       count(*) AS anomalies,
       count(DISTINCT uid) AS users
FROM anomalies
GROUP BY 1, 2
