SELECT project_id FROM cloud_projects
