SELECT DISTINCT request_id, ts, http_status, body
FROM delete_requests JOIN $delete_permission USING (request_id)
