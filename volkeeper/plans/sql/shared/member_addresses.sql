SELECT r.project_id, u.email
FROM role_assignments r JOIN cloud_users u ON u.user_id = coalesce(r.user_ref.id, r.user_id)
WHERE u.email <> ''
