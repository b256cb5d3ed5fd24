-- Every poll with its list of elements, which is null unless the poll brought a page.
SELECT *, CASE WHEN status_code = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
               THEN json_extract(try_cast(body AS JSON), '$[*]') END AS page
FROM api_polls
