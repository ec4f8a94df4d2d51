SELECT project_id, email, count(*) AS assignments FROM $member_addresses GROUP BY project_id, email
