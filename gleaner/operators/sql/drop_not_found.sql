SELECT * FROM profile_pages WHERE html IS NULL OR NOT regexp_matches(html, 'Sorry, the recipient you(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)re looking for can(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)t be found')
