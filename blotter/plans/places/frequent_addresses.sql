SELECT upper(trim(regexp_replace(address, ' +', ' ', 'g'), ' ')) AS place, count(*) AS estimated_rows
FROM listings WHERE place <> '' GROUP BY 1 QUALIFY 2000 * estimated_rows >= sum(estimated_rows) OVER ()
