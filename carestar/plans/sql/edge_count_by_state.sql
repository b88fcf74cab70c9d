SELECT min(state) AS state, count(*) AS hospitals,
       count(*) FILTER (WHERE overall_rating <= 2) AS sources,
       count(*) FILTER (WHERE overall_rating >= 4) AS targets,
       count(*) FILTER (WHERE overall_rating <= 2) * count(*) FILTER (WHERE overall_rating >= 4)
           - count(*) FILTER (WHERE overall_rating <= 2 AND overall_rating >= 4) AS edges
FROM hosp
GROUP BY lower(rtrim(state))
