SELECT host_id, response_rate,
    if(response_rate > 95, 'very_good', if(response_rate > 80, 'good',
        if(response_rate > 60, 'fair', 'poor'))) AS response_rate_tag
FROM typed_hosts
